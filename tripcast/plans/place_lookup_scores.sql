-- Newest weather, exchange and fare scores looked up per destination (target month 2).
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
    FROM fare_snapshots WHERE airportId IS NOT NULL) WHERE rn = 1)
SELECT p.placeId, w.score AS weatherScore, e.score AS exchangeScore, f.score AS fareScore
FROM place_static p
LEFT JOIN w ON w.country = p.countryCode AND w.state = coalesce(p.stateCode, 'no_state')
LEFT JOIN e ON e.code = p.currencyUnit
LEFT JOIN f ON f.airportId = p.airport1
