-- Mean of each scored measure per region and calendar month since the cutoff.
SELECT country, state, month(measureDate) AS month, count(*) AS rows,
       avg(averageMaxTemp) AS averageMaxTemp, avg(averageMinTemp) AS averageMinTemp,
       avg(averageMonthlyTemp) AS averageMonthlyTemp, avg(maxTempMonth) AS maxTempMonth,
       avg(minTempMonth) AS minTempMonth, avg(daysMaxTempOver32) AS daysMaxTempOver32,
       avg(daysMinTempUnder00) AS daysMinTempUnder00, avg(daysPrecipitationOver00) AS daysPrecipitationOver00,
       avg(daysPrecipitationOver25) AS daysPrecipitationOver25, avg(highestDailyPrecipitation) AS highestDailyPrecipitation,
       avg(totalMonthlyPrecipitation) AS totalMonthlyPrecipitation, avg(daysSnowDepthOver25) AS daysSnowDepthOver25,
       avg(daysSnowFallOver25) AS daysSnowFallOver25, avg(highestDailySnowDepth) AS highestDailySnowDepth,
       avg(highestDailySnowFall) AS highestDailySnowFall, avg(totalMonthlySnowfall) AS totalMonthlySnowfall
FROM raw_climate_summary
WHERE measureDate > TIMESTAMP '2016-12-30 00:00:00' AND country IS NOT NULL AND state IS NOT NULL
GROUP BY 1, 2, 3
HAVING count(averageMaxTemp) + count(averageMinTemp) + count(averageMonthlyTemp) + count(maxTempMonth)
     + count(minTempMonth) + count(daysMaxTempOver32) + count(daysMinTempUnder00) + count(daysPrecipitationOver00)
     + count(daysPrecipitationOver25) + count(highestDailyPrecipitation) + count(totalMonthlyPrecipitation)
     + count(daysSnowDepthOver25) + count(daysSnowFallOver25) + count(highestDailySnowDepth)
     + count(highestDailySnowFall) + count(totalMonthlySnowfall) + count(coolingDegreeDays)
     + count(heatingDegreeDays) + count(daysMaxTempUnder00) + count(daysMaxTempOver21)
     + count(daysMaxTempUnderMinus17) + count(daysPrecipitationOver12) + count(averageWindSpeed) > 0
