-- Round trips of the newest call's outbound window at 2024-01-30 12:00:00.
WITH w AS (SELECT max(writeDate) AS W FROM raw_flight_quotes),
c AS (SELECT max(apiCallId) AS C FROM raw_flight_quotes, w WHERE writeDate = W),
b AS (SELECT q.*, CASE WHEN isnan(minPrice) THEN NULL ELSE minPrice END AS price
      FROM raw_flight_quotes q, c WHERE q.apiCallId = c.C),
o AS (SELECT b.* FROM b, w
      WHERE queryDestinationPlace IS DISTINCT FROM 'ICN'
        AND writeDate > date_trunc('day', W)
        AND quoteFirstDepartureDate > TIMESTAMP '2024-01-30' + INTERVAL 173 DAY
        AND quoteFirstDepartureDate < TIMESTAMP '2024-01-30' + INTERVAL 188 DAY)
SELECT o.rawFlightQuotesId, o.queryDestinationPlace AS airportId,
       CASE WHEN EXISTS (SELECT 1 FROM b r WHERE r.queryOriginPlace = o.queryDestinationPlace
                           AND r.quoteFirstDepartureDate = o.quoteFirstDepartureDate + INTERVAL 7 DAY)
            THEN strftime(o.quoteFirstDepartureDate, '%Y-%m-%d %H:%M:%S') || '_' ||
                 strftime(o.quoteFirstDepartureDate + INTERVAL 7 DAY, '%Y-%m-%d %H:%M:%S')
            ELSE strftime(o.quoteFirstDepartureDate, '%Y-%m-%d %H:%M:%S') || 'no' END AS roundTripDate,
       o.price + (SELECT min(r.price) FROM b r WHERE r.queryOriginPlace = o.queryDestinationPlace
                    AND r.quoteFirstDepartureDate = o.quoteFirstDepartureDate + INTERVAL 7 DAY) AS roundTripPrice
FROM o
