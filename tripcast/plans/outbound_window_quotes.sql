-- Outbound quotes of the newest call written on its last day, departing 174 to 187 days after 2024-01-30.
WITH w AS (SELECT max(writeDate) AS W FROM raw_flight_quotes),
c AS (SELECT max(apiCallId) AS C FROM raw_flight_quotes, w WHERE writeDate = W)
SELECT rawFlightQuotesId, apiCallId, minPrice, queryOriginPlace, queryDestinationPlace, quoteFirstDepartureDate, writeDate
FROM raw_flight_quotes q, c, w
WHERE q.apiCallId = c.C AND queryDestinationPlace IS DISTINCT FROM 'ICN' AND writeDate > date_trunc('day', W)
  AND quoteFirstDepartureDate > TIMESTAMP '2024-01-30' + INTERVAL 173 DAY
  AND quoteFirstDepartureDate < TIMESTAMP '2024-01-30' + INTERVAL 188 DAY
