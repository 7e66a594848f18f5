-- Keys whose newest stored row is more than 3 days before 2024-01-30 12:00:00.
WITH k AS (
  SELECT 'weather' AS source, country || '|' || state AS key, created FROM weather_snapshots
  WHERE country IS NOT NULL AND state IS NOT NULL
  UNION ALL SELECT 'exchange', currencyUnit, created FROM exchange_snapshots WHERE currencyUnit IS NOT NULL
  UNION ALL SELECT 'fare', airportId, created FROM fare_snapshots WHERE airportId IS NOT NULL),
n AS (SELECT source, key, max(created) AS newest FROM k WHERE created <= TIMESTAMP '2024-01-30 12:00:00' GROUP BY 1, 2)
SELECT source, key, newest,
       CAST(floor((epoch_us(TIMESTAMP '2024-01-30 12:00:00') - epoch_us(newest)) / 86400000000.0) AS INTEGER) AS ageDays
FROM n WHERE newest < TIMESTAMP '2024-01-30 12:00:00' - INTERVAL 3 DAY
