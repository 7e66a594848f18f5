-- Which destinations found no weather, exchange or fare row.
WITH w AS (SELECT DISTINCT country, state FROM weather_snapshots WHERE month = 2),
e AS (SELECT DISTINCT substr(currencyUnit, 1, 3) AS code FROM exchange_snapshots WHERE currencyUnit IS NOT NULL),
f AS (SELECT DISTINCT airportId FROM fare_snapshots WHERE airportId IS NOT NULL),
l AS (
  SELECT p.placeId,
         NOT EXISTS (SELECT 1 FROM w WHERE w.country = p.countryCode AND w.state = coalesce(p.stateCode, 'no_state')) AS noWeather,
         NOT EXISTS (SELECT 1 FROM e WHERE e.code = p.currencyUnit) AS noExchange,
         NOT EXISTS (SELECT 1 FROM f WHERE f.airportId = p.airport1) AS noFare
  FROM place_static p)
SELECT placeId, noWeather, noExchange, noFare, CAST(noWeather AS INTEGER) + CAST(noExchange AS INTEGER) + CAST(noFare AS INTEGER) AS missing
FROM l
