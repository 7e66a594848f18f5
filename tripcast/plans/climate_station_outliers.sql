-- Measures more than four spreads away from the mean of their region and calendar month.
WITH long AS (
  UNPIVOT (SELECT * FROM raw_climate_summary
           WHERE measureDate > TIMESTAMP '2016-12-30' AND country IS NOT NULL AND state IS NOT NULL)
  ON averageMaxTemp, averageMinTemp, averageMonthlyTemp, maxTempMonth, minTempMonth, daysMaxTempOver32, daysMinTempUnder00,
     daysPrecipitationOver00, daysPrecipitationOver25, highestDailyPrecipitation, totalMonthlyPrecipitation,
     daysSnowDepthOver25, daysSnowFallOver25, highestDailySnowDepth, highestDailySnowFall, totalMonthlySnowfall
  INTO NAME measure VALUE value),
means AS (
  SELECT *, avg(value) OVER (PARTITION BY country, state, month(measureDate), measure) AS regionMean
  FROM long WHERE isfinite(value)),
spreads AS (SELECT measure, sqrt(avg((value - regionMean) ** 2)) AS spread FROM means GROUP BY 1)
SELECT DISTINCT rawWeatherGlobalSummaryId, station, country, state, measureDate, measure, value, regionMean,
       (value - regionMean) / spread AS deviation
FROM means JOIN spreads USING (measure) WHERE spread > 0 AND abs(value - regionMean) > 4 * spread
