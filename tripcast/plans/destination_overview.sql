-- Destinations with titles, score and newest stored texts at 2024-01-30 12:00:00.
WITH w AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY country, state ORDER BY created DESC, weatherId DESC) AS rn
    FROM weather_snapshots WHERE month = 2) WHERE rn = 1),
e AS (
  SELECT * FROM (
    SELECT *, substr(currencyUnit, 1, 3) AS code,
           row_number() OVER (PARTITION BY substr(currencyUnit, 1, 3) ORDER BY created DESC, exchangeId DESC) AS rn
    FROM exchange_snapshots WHERE currencyUnit IS NOT NULL) WHERE rn = 1),
f AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY airportId ORDER BY created DESC, flightPriceId DESC) AS rn
    FROM fare_snapshots WHERE airportId IS NOT NULL) WHERE rn = 1),
l AS (
  SELECT p.placeId, countryName, titleKor, regexp_replace(titleEng, '^\s+|\s+$', '', 'g') AS titleEng,
         w.score AS ws, e.score AS es, f.score AS fs, w.description AS weatherDescription, rainDays, placeAverage,
         e.currencyUnit AS rateUnit, rateDescription, todayRate, weekAgoRate, monthAgoRate,
         flightPriceDescription, flightTodayMinimum, flightTodayAverage
  FROM place_static p
  LEFT JOIN w ON w.country = p.countryCode AND w.state = coalesce(p.stateCode, 'no_state')
  LEFT JOIN e ON e.code = p.currencyUnit
  LEFT JOIN f ON f.airportId = p.airport1),
r AS (
  SELECT *, coalesce(CAST(es AS DOUBLE), 100.0) * CAST(0.2 AS DOUBLE)
         + coalesce(CAST(ws AS DOUBLE), (SELECT avg(ws) FROM l)) * CAST(0.6 AS DOUBLE)
         + coalesce(CAST(fs AS DOUBLE), 100.0) * CAST(0.2 AS DOUBLE) AS raw
  FROM l)
SELECT placeId, countryName, titleKor, titleEng, CAST(trunc(raw) AS INTEGER) AS score, weatherDescription, rainDays,
       placeAverage, rateUnit, rateDescription, todayRate, weekAgoRate, monthAgoRate, flightPriceDescription,
       flightTodayMinimum, flightTodayAverage, TIMESTAMP '2024-01-30 12:00:00' AS created,
       TIMESTAMP '2024-01-30 00:00:00' AS dateToShow
FROM r
