-- Stored weather rows refreshed with the current home temperature at 2024-01-30 12:00:00.
WITH home AS (
  SELECT temperature AS t FROM raw_seoul_weather WHERE temperatureMax IS DISTINCT FROM -999.0
  ORDER BY writeDate DESC NULLS LAST, rawWeatherSeoulId ASC LIMIT 1),
c AS (
  SELECT w.*, home.t AS home,
         CASE WHEN home.t - placeAverage > 3 THEN 'lowerHere' WHEN home.t - placeAverage < -3 THEN 'higherHere'
              ELSE 'similar' END AS cmp
  FROM weather_snapshots w, home)
SELECT weatherId, country, state, month, score, coalesce(rainDays, 0) AS rainDays, placeAverage, home AS seoulToday,
       lowTempPenalty, highTempPenalty, snowPenalty, rainPenalty, reasonBad, cmp AS compareTempSeoul, '날씨' AS title,
       '한 달 뒤는 ' ||
       CASE WHEN score >= 90 THEN '가장 즐기기 좋은 시기에요.' WHEN score >= 80 THEN '여행하기 적당한 시기에요.'
            WHEN score < 80 AND reasonBad = 'justNotGood' THEN '여행하기 조금 불편한 날씨에요.'
            WHEN score < 80 AND reasonBad = 'tempLow' THEN '많이 추워 여행하기 불편한 시기에요.'
            WHEN score < 80 AND reasonBad = 'tempHigh' THEN '많이 더워 여행하기 불편한 시기에요.'
            WHEN score < 80 AND reasonBad = 'snow' THEN '눈이 많이 와 조금 불편한 시기에요.'
            WHEN score < 80 AND reasonBad = 'rain' THEN '비가 많이 와 조금 불편한 시기에요.'
            ELSE '가장 즐기기 좋은 시기에요.' END || ' ' ||
       CASE cmp WHEN 'similar' THEN '지금의 한국 기온과 비슷해요' WHEN 'lowerHere' THEN '지금의 한국 기온보다는 낮아요.'
                ELSE '지금의 한국 기온보다는 높아요.' END AS description,
       TIMESTAMP '2024-01-30 12:00:00' AS created, TIMESTAMP '2024-01-30 00:00:00' AS dateToShow
FROM c
