-- Fares of the newest call, scored against the airport's earlier fares.
WITH calls AS (
  SELECT apiCallId, max(writeDate) AS W FROM raw_flight_quotes GROUP BY apiCallId
  HAVING count(*) >= 30 AND max(writeDate) IS NOT NULL),
b AS (SELECT q.*, c.W, CASE WHEN isnan(minPrice) THEN NULL ELSE minPrice END AS price
      FROM raw_flight_quotes q JOIN calls c USING (apiCallId)),
o AS (SELECT * FROM b
      WHERE queryDestinationPlace IS DISTINCT FROM 'ICN' AND writeDate > date_trunc('day', W)
        AND quoteFirstDepartureDate > date_trunc('day', W) + INTERVAL 173 DAY
        AND quoteFirstDepartureDate < date_trunc('day', W) + INTERVAL 188 DAY),
t AS (SELECT o.apiCallId, o.W, o.queryDestinationPlace AS airportId,
             o.price + (SELECT min(r.price) FROM b r WHERE r.apiCallId = o.apiCallId
                          AND r.queryOriginPlace = o.queryDestinationPlace
                          AND r.quoteFirstDepartureDate = o.quoteFirstDepartureDate + INTERVAL 7 DAY) AS p
      FROM o),
s AS (SELECT apiCallId, W, airportId, CAST(trunc(min(p)) AS INTEGER) AS mn, CAST(trunc(avg(p)) AS INTEGER) AS av
      FROM t WHERE p IS NOT NULL AND airportId IS NOT NULL GROUP BY 1, 2, 3),
newest AS (SELECT max(apiCallId) AS C FROM raw_flight_quotes WHERE writeDate = (SELECT max(writeDate) FROM raw_flight_quotes)),
x AS (SELECT s.* FROM s, newest WHERE apiCallId = C)
SELECT airportId, mn AS flightTodayMinimum, av AS flightTodayAverage,
       (SELECT arg_max(p.mn, (p.W, p.apiCallId)) FROM s p WHERE p.airportId = x.airportId AND p.W <= x.W - INTERVAL 30 DAY) AS flightMonthAgoMinimum,
       (SELECT arg_max(p.av, (p.W, p.apiCallId)) FROM s p WHERE p.airportId = x.airportId AND p.W <= x.W - INTERVAL 30 DAY) AS flightMonthAgoAverage,
       (SELECT CASE WHEN sum(p.mn) > 0 AND x.mn * count(*) > sum(p.mn)
                    THEN CAST(trunc((200 * sum(p.mn) - 100 * x.mn * count(*)) / sum(p.mn)) AS INTEGER) ELSE 100 END
        FROM s p WHERE p.airportId = x.airportId AND p.W < x.W) AS score,
       W AS created, date_trunc('day', W) AS dateToShow
FROM x
