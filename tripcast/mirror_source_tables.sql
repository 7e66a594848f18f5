-- Rows copied per source table by a mirror run.
SELECT 'raw_exchange' AS "table", count(*) AS rows FROM raw_exchange
UNION ALL SELECT 'raw_flight_quotes', count(*) FROM raw_flight_quotes
UNION ALL SELECT 'raw_climate_summary', count(*) FROM raw_climate_summary
UNION ALL SELECT 'raw_seoul_weather', count(*) FROM raw_seoul_weather
UNION ALL SELECT 'place_static', count(*) FROM place_static
