-- Fare summary of every call with at least 30 rows, each run at its own newest write time.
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
      FROM t WHERE p IS NOT NULL AND airportId IS NOT NULL GROUP BY 1, 2, 3)
SELECT apiCallId,
       'flightPrice_' || lpad(CAST(row_number() OVER (PARTITION BY apiCallId ORDER BY airportId) AS VARCHAR), 4, '0')
         || '_' || strftime(W, '%Y%m%d%H%M%S') AS flightPriceId,
       airportId, CAST(NULL AS VARCHAR) AS flightPriceTitle,
       '지금의 최저가는 ' || mn || '원, 평균 가격은 ' || av || '원이에요' AS flightPriceDescription,
       mn AS flightTodayMinimum, av AS flightTodayAverage, 100 AS score, W AS created, date_trunc('day', W) AS dateToShow
FROM s
