-- Typed home readings with the marker flag and the first reason a row is unusable.
SELECT rawWeatherSeoulId, temperature,
       CASE WHEN temperatureMax = -999.0 THEN NULL ELSE temperatureMax END AS temperatureMax,
       coalesce(temperatureMax = -999.0, false) AS marker, writeDate, forcastDate,
       CASE WHEN writeDate IS NULL THEN 'missing_write' WHEN temperatureMax = -999.0 THEN 'marker'
            WHEN temperature IS NULL THEN 'missing_temperature' END AS reason
FROM raw_seoul_weather
