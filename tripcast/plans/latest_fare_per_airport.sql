-- Newest stored fare row per airport.
SELECT airportId, flightPriceId, score, flightTodayMinimum, flightTodayAverage, created FROM (
  SELECT *, row_number() OVER (PARTITION BY airportId ORDER BY created DESC, flightPriceId DESC) AS rn
  FROM fare_snapshots WHERE airportId IS NOT NULL) WHERE rn = 1
