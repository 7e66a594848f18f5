-- Per-call counts over distinct quote ids.
WITH d AS (SELECT DISTINCT ON (rawFlightQuotesId) * FROM raw_flight_quotes)
SELECT apiCallId, count(*) AS quotes,
       count(*) FILTER (WHERE queryDestinationPlace IS DISTINCT FROM 'ICN') AS outbound,
       count(*) FILTER (WHERE queryDestinationPlace = 'ICN') AS inbound,
       count(*) FILTER (WHERE minPrice IS NOT NULL AND NOT isnan(minPrice)) AS priced,
       min(writeDate) AS firstWrite, max(writeDate) AS lastWrite, count(*) >= 30 AS usable
FROM d GROUP BY apiCallId
