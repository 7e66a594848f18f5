-- Main bad-weather reason per region for February, by fixed priority.
WITH home AS (
  SELECT temperature AS seoulToday FROM raw_seoul_weather
  WHERE temperatureMax IS DISTINCT FROM -999.0
  ORDER BY writeDate DESC NULLS LAST, rawWeatherSeoulId ASC LIMIT 1),
m AS (
  SELECT country, state, month(measureDate) AS month,
         avg(averageMaxTemp) AS aMax, avg(averageMinTemp) AS aMin, avg(averageMonthlyTemp) AS aMon,
         avg(maxTempMonth) AS mxM, avg(minTempMonth) AS mnM, avg(daysMaxTempOver32) AS d32,
         avg(daysMinTempUnder00) AS d00, avg(daysPrecipitationOver00) AS p00,
         avg(daysPrecipitationOver25) AS p25, avg(highestDailyPrecipitation) AS hp,
         avg(totalMonthlyPrecipitation) AS tp, avg(daysSnowDepthOver25) AS sd25,
         avg(daysSnowFallOver25) AS sf25, avg(highestDailySnowDepth) AS hsd,
         avg(highestDailySnowFall) AS hsf, avg(totalMonthlySnowfall) AS ts,
         bool_or(COLUMNS('^(averageMaxTemp|averageMinTemp|averageMonthlyTemp|maxTempMonth|minTempMonth|daysMaxTempOver32|daysMinTempUnder00|daysPrecipitationOver00|daysPrecipitationOver25|highestDailyPrecipitation|totalMonthlyPrecipitation|daysSnowDepthOver25|daysSnowFallOver25|highestDailySnowDepth|highestDailySnowFall|totalMonthlySnowfall|coolingDegreeDays|heatingDegreeDays|daysMaxTempUnder00|daysMaxTempOver21|daysMaxTempUnderMinus17|daysPrecipitationOver12|averageWindSpeed)$') IS NOT NULL) AS anym
  FROM raw_climate_summary
  WHERE measureDate > TIMESTAMP '2016-12-30 00:00:00' AND country IS NOT NULL AND state IS NOT NULL
    AND month(measureDate) = 2
  GROUP BY 1, 2, 3),
m2 AS (SELECT * EXCLUDE (anym), greatest(*COLUMNS('^anym')) AS keep FROM m),
c AS (SELECT *, (country IN ('ID','TH','VM','MY','LA','SG') OR state IN ('HI','GU')) AS trop FROM m2 WHERE keep),
p AS (
  SELECT *,
    CASE WHEN trop THEN (coalesce(greatest(aMax - 31, 0), 0) + coalesce(greatest(aMon - 28, 0), 0) + coalesce(greatest(d32 - 10, 0), 0) + coalesce(greatest(mxM - 34, 0), 0)) / 1
         ELSE (coalesce(greatest(aMax - 24, 0), 0) + coalesce(greatest(aMon - 18, 0), 0) + coalesce(greatest(d32 - 12, 0), 0) + coalesce(greatest(mxM - 31, 0), 0)) / 2 END AS hi,
    CASE WHEN trop THEN coalesce(greatest(16 - aMin, 0), 0) + coalesce(greatest(20 - aMon, 0), 0) + coalesce(greatest(d00 - 1, 0), 0) + coalesce(greatest(13 - mnM, 0), 0)
         ELSE coalesce(greatest(12 - aMin, 0), 0) + coalesce(greatest(12 - aMon, 0), 0) + coalesce(greatest(d00 - 25, 0), 0) + coalesce(greatest(0 - mnM, 0), 0) END AS lo,
    CASE WHEN trop THEN (coalesce(greatest(p25 - 10, 0), 0) + coalesce(greatest(hp - 34, 0), 0) + coalesce(greatest(tp - 120, 0), 0)) / 50
         ELSE (coalesce(greatest(p25 - 16, 0), 0) + coalesce(greatest(hp - 34, 0), 0) + coalesce(greatest(tp - 108, 0), 0)) / 100 END AS ra,
    CASE WHEN trop THEN (coalesce(greatest(sd25, 0), 0) + coalesce(greatest(sf25, 0), 0) + coalesce(greatest(hsd, 0), 0) + coalesce(greatest(hsf, 0), 0) + coalesce(greatest(ts, 0), 0)) / 50
         ELSE (coalesce(greatest(sd25 - 17, 0), 0) + coalesce(greatest(sf25 - 3, 0), 0) + coalesce(greatest(hsd - 2, 0), 0) + coalesce(greatest(hsf - 14, 0), 0) + coalesce(greatest(ts - 21, 0), 0)) / 100 END AS sn
  FROM c),
s AS (
  SELECT *, 100 - hi - lo - ra - sn AS sc,
    CASE WHEN aMax IS NULL AND aMin IS NULL THEN aMon
         WHEN aMon IS NULL THEN coalesce((aMax + aMin) / 2, aMax, aMin)
         ELSE (coalesce((aMax + aMin) / 2, aMax, aMin) + aMon) / 2 END AS pa
  FROM p),
r AS (
  SELECT s.*, home.seoulToday,
    CASE WHEN sc >= 80 THEN 'good' WHEN ra >= 10 THEN 'rain' WHEN sn >= 10 THEN 'snow'
         WHEN hi >= 10 THEN 'tempHigh' WHEN lo >= 10 THEN 'tempLow' ELSE 'justNotGood' END AS reasonBad,
    CASE WHEN home.seoulToday - pa > 3 THEN 'lowerHere' WHEN home.seoulToday - pa < -3 THEN 'higherHere'
         ELSE 'similar' END AS cmp
  FROM s, home)
SELECT country, state, sc AS score,
       CASE WHEN sc >= 80 THEN 'good' WHEN ra >= 10 THEN 'rain' WHEN sn >= 10 THEN 'snow'
            WHEN hi >= 10 THEN 'tempHigh' WHEN lo >= 10 THEN 'tempLow' ELSE 'justNotGood' END AS reasonBad
FROM s
