-- Deliveries of API calls after which any call had a quote for 30 minutes or longer.
WITH q AS (SELECT DISTINCT ON (rawFlightQuotesId) apiCallId, writeDate FROM raw_flight_quotes WHERE writeDate IS NOT NULL),
s AS (SELECT *, coalesce(writeDate - lag(writeDate) OVER w >= INTERVAL 30 MINUTE, true) AS opens FROM q
      WINDOW w AS (PARTITION BY apiCallId ORDER BY writeDate)),
d AS (SELECT *, sum(CAST(opens AS INTEGER)) OVER (PARTITION BY apiCallId ORDER BY writeDate) AS delivery FROM s)
SELECT apiCallId, min(writeDate) AS firstWrite, max(writeDate) AS lastWrite, count(*) AS quotes
FROM d GROUP BY apiCallId, delivery
HAVING (SELECT max(writeDate) FROM q) - max(writeDate) >= INTERVAL 30 MINUTE
