-- Destination scores at 2024-01-30 12:00:00 (target month 2).
WITH w AS (
  SELECT country, state, score FROM (
    SELECT *, row_number() OVER (PARTITION BY country, state ORDER BY created DESC, weatherId DESC) AS rn
    FROM weather_snapshots WHERE month = 2) WHERE rn = 1),
e AS (
  SELECT code, score FROM (
    SELECT *, substr(currencyUnit, 1, 3) AS code,
           row_number() OVER (PARTITION BY substr(currencyUnit, 1, 3) ORDER BY created DESC, exchangeId DESC) AS rn
    FROM exchange_snapshots WHERE currencyUnit IS NOT NULL) WHERE rn = 1),
f AS (
  SELECT airportId, score FROM (
    SELECT *, row_number() OVER (PARTITION BY airportId ORDER BY created DESC, flightPriceId DESC) AS rn
    FROM fare_snapshots WHERE airportId IS NOT NULL) WHERE rn = 1),
l AS (
  SELECT p.placeId, w.score AS ws, e.score AS es, f.score AS fs
  FROM place_static p
  LEFT JOIN w ON w.country = p.countryCode AND w.state = coalesce(p.stateCode, 'no_state')
  LEFT JOIN e ON e.code = p.currencyUnit
  LEFT JOIN f ON f.airportId = p.airport1),
m AS (SELECT avg(ws) AS mw FROM l)
SELECT 'placeMainDesc_' || lpad(CAST(row_number() OVER (ORDER BY placeId) AS VARCHAR), 4, '0') || '_20240130120000' AS placeMainDescId,
       placeId,
       CAST(trunc(coalesce(CAST(es AS DOUBLE), 100.0) * CAST(0.2 AS DOUBLE)
                  + coalesce(CAST(ws AS DOUBLE), mw) * CAST(0.6 AS DOUBLE)
                  + coalesce(CAST(fs AS DOUBLE), 100.0) * CAST(0.2 AS DOUBLE)) AS INTEGER) AS score,
       TIMESTAMP '2024-01-30 12:00:00' AS created, TIMESTAMP '2024-01-30 00:00:00' AS dateToShow
FROM l, m
