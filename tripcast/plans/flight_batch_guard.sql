-- Size and newest write of the newest API call.
WITH w AS (SELECT max(writeDate) AS W FROM raw_flight_quotes),
c AS (SELECT max(apiCallId) AS C FROM raw_flight_quotes, w WHERE writeDate = W)
SELECT apiCallId, count(*) AS rows, max(writeDate) AS newestWrite
FROM raw_flight_quotes q, c WHERE q.apiCallId = c.C GROUP BY apiCallId
