-- Lowest and mean round trip per airport from the newest call at 2024-01-30 12:00:00.
WITH w AS (SELECT max(writeDate) AS W FROM raw_flight_quotes),
c AS (SELECT max(apiCallId) AS C FROM raw_flight_quotes, w WHERE writeDate = W),
b AS (SELECT q.*, CASE WHEN isnan(minPrice) THEN NULL ELSE minPrice END AS price
      FROM raw_flight_quotes q, c WHERE q.apiCallId = c.C),
o AS (SELECT b.* FROM b, w
      WHERE queryDestinationPlace IS DISTINCT FROM 'ICN' AND writeDate > date_trunc('day', W)
        AND quoteFirstDepartureDate > TIMESTAMP '2024-01-30' + INTERVAL 173 DAY
        AND quoteFirstDepartureDate < TIMESTAMP '2024-01-30' + INTERVAL 188 DAY),
t AS (SELECT o.queryDestinationPlace AS airportId,
             o.price + (SELECT min(r.price) FROM b r WHERE r.queryOriginPlace = o.queryDestinationPlace
                          AND r.quoteFirstDepartureDate = o.quoteFirstDepartureDate + INTERVAL 7 DAY) AS p
      FROM o)
SELECT airportId, count(*) AS trips, CAST(trunc(min(p)) AS INTEGER) AS flightTodayMinimum,
       CAST(trunc(avg(p)) AS INTEGER) AS flightTodayAverage,
       '지금의 최저가는 ' || CAST(trunc(min(p)) AS INTEGER) || '원, 평균 가격은 ' || CAST(trunc(avg(p)) AS INTEGER) || '원이에요' AS flightPriceDescription
FROM t WHERE p IS NOT NULL AND airportId IS NOT NULL GROUP BY airportId
