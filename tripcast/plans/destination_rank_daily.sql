-- Destinations ranked by score for each day from 2023-12-01 to 2024-01-30, with the previous day's rank.
WITH h AS (
WITH d AS (
  SELECT CAST(g.day AS DATE) AS day, CAST(g.day AS TIMESTAMP) + INTERVAL 12 HOUR AS noon
  FROM generate_series(TIMESTAMP '2023-12-01', TIMESTAMP '2024-01-30', INTERVAL 1 DAY) AS g(day)),
w AS (
  SELECT day, country, state, score FROM (
    SELECT d.day, s.*, row_number() OVER (PARTITION BY d.day, s.country, s.state ORDER BY s.created DESC, s.weatherId DESC) AS rn
    FROM d JOIN weather_snapshots s ON s.created <= d.noon AND s.month = month(d.noon + INTERVAL 1 MONTH)) WHERE rn = 1),
e AS (
  SELECT day, code, score FROM (
    SELECT d.day, s.*, substr(s.currencyUnit, 1, 3) AS code,
           row_number() OVER (PARTITION BY d.day, substr(s.currencyUnit, 1, 3) ORDER BY s.created DESC, s.exchangeId DESC) AS rn
    FROM d JOIN exchange_snapshots s ON s.created <= d.noon AND s.currencyUnit IS NOT NULL) WHERE rn = 1),
f AS (
  SELECT day, airportId, score FROM (
    SELECT d.day, s.*, row_number() OVER (PARTITION BY d.day, s.airportId ORDER BY s.created DESC, s.flightPriceId DESC) AS rn
    FROM d JOIN fare_snapshots s ON s.created <= d.noon AND s.airportId IS NOT NULL) WHERE rn = 1),
l AS (
  SELECT d.day, d.noon, p.placeId, w.score AS ws, e.score AS es, f.score AS fs
  FROM d CROSS JOIN place_static p
  LEFT JOIN w ON w.day = d.day AND w.country = p.countryCode AND w.state = coalesce(p.stateCode, 'no_state')
  LEFT JOIN e ON e.day = d.day AND e.code = p.currencyUnit
  LEFT JOIN f ON f.day = d.day AND f.airportId = p.airport1),
m AS (SELECT day, avg(ws) AS mw FROM l GROUP BY day),
pos AS (SELECT placeId, row_number() OVER (ORDER BY placeId) AS n FROM place_static)
SELECT l.day, 'placeMainDesc_' || lpad(CAST(n AS VARCHAR), 4, '0') || '_' || strftime(noon, '%Y%m%d%H%M%S') AS placeMainDescId,
       l.placeId,
       CAST(trunc(coalesce(CAST(es AS DOUBLE), 100.0) * CAST(0.2 AS DOUBLE)
                  + coalesce(CAST(ws AS DOUBLE), mw) * CAST(0.6 AS DOUBLE)
                  + coalesce(CAST(fs AS DOUBLE), 100.0) * CAST(0.2 AS DOUBLE)) AS INTEGER) AS score,
       noon AS created, CAST(l.day AS TIMESTAMP) AS dateToShow
FROM l JOIN m USING (day) JOIN pos USING (placeId)
WHERE mw IS NOT NULL
),
r AS (SELECT day, placeId, score,
             CAST(row_number() OVER (PARTITION BY day ORDER BY score DESC, placeId) AS INTEGER) AS rank
      FROM h)
SELECT r.day, r.placeId, r.score, r.rank, p.rank AS previousRank, p.rank - r.rank AS movement
FROM r LEFT JOIN r AS p ON p.placeId = r.placeId AND p.day = r.day - 1
