-- Newest home reading without the missing marker.
SELECT rawWeatherSeoulId, writeDate, temperature AS seoulToday FROM raw_seoul_weather
WHERE temperatureMax IS DISTINCT FROM -999.0
ORDER BY writeDate DESC NULLS LAST, rawWeatherSeoulId ASC LIMIT 1
