-- Distinct station-months with normalised keys, measure counts and the first reason a row is unusable.
WITH d AS (SELECT DISTINCT ON (rawWeatherGlobalSummaryId) * FROM raw_climate_summary),
n AS (SELECT *, upper(trim(country)) AS c, trim(state) AS s,
             (averageMaxTemp IS NOT NULL)::INT + (averageMinTemp IS NOT NULL)::INT + (averageMonthlyTemp IS NOT NULL)::INT
             + (maxTempMonth IS NOT NULL)::INT + (minTempMonth IS NOT NULL)::INT + (daysMaxTempOver32 IS NOT NULL)::INT
             + (daysMinTempUnder00 IS NOT NULL)::INT + (daysPrecipitationOver00 IS NOT NULL)::INT
             + (daysPrecipitationOver25 IS NOT NULL)::INT + (highestDailyPrecipitation IS NOT NULL)::INT
             + (totalMonthlyPrecipitation IS NOT NULL)::INT + (daysSnowDepthOver25 IS NOT NULL)::INT
             + (daysSnowFallOver25 IS NOT NULL)::INT + (highestDailySnowDepth IS NOT NULL)::INT
             + (highestDailySnowFall IS NOT NULL)::INT + (totalMonthlySnowfall IS NOT NULL)::INT
             + (coolingDegreeDays IS NOT NULL)::INT + (heatingDegreeDays IS NOT NULL)::INT
             + (daysMaxTempUnder00 IS NOT NULL)::INT + (daysMaxTempOver21 IS NOT NULL)::INT
             + (daysMaxTempUnderMinus17 IS NOT NULL)::INT + (daysPrecipitationOver12 IS NOT NULL)::INT
             + (averageWindSpeed IS NOT NULL)::INT AS measures
      FROM d)
SELECT rawWeatherGlobalSummaryId, station, c AS country,
       CASE WHEN s IS NULL OR s = '' THEN 'no_state' ELSE s END AS state, measureDate,
       CAST(month(measureDate) AS INTEGER) AS month, CAST(measures AS INTEGER) AS measures,
       CASE WHEN measureDate IS NULL THEN 'missing_date' WHEN c IS NULL OR c = '' THEN 'missing_country'
            WHEN measures = 0 THEN 'no_measures' END AS reason
FROM n
