-- One row per station and month: the row with the greatest id.
SELECT * EXCLUDE (rn) FROM (
  SELECT station, measureDate, rawWeatherGlobalSummaryId, country, state, averageMaxTemp, averageMinTemp,
         averageMonthlyTemp, maxTempMonth, minTempMonth, daysMaxTempOver32, daysMinTempUnder00,
         daysPrecipitationOver00, daysPrecipitationOver25, highestDailyPrecipitation, totalMonthlyPrecipitation,
         daysSnowDepthOver25, daysSnowFallOver25, highestDailySnowDepth, highestDailySnowFall, totalMonthlySnowfall,
         coolingDegreeDays, heatingDegreeDays, daysMaxTempUnder00, daysMaxTempOver21, daysMaxTempUnderMinus17,
         daysPrecipitationOver12, averageWindSpeed,
         row_number() OVER (PARTITION BY station, measureDate ORDER BY rawWeatherGlobalSummaryId DESC) AS rn
  FROM raw_climate_summary WHERE measureDate IS NOT NULL) WHERE rn = 1
