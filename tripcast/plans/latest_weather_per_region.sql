-- Newest stored February weather row per region.
SELECT country, state, weatherId, score, created FROM (
  SELECT *, row_number() OVER (PARTITION BY country, state ORDER BY created DESC, weatherId DESC) AS rn
  FROM weather_snapshots WHERE month = 2) WHERE rn = 1
