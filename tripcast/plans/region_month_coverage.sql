-- Rows, stations and years behind each region and month since the cutoff.
SELECT country, state, month(measureDate) AS month, count(*) AS rows, count(DISTINCT station) AS stations,
       count(DISTINCT year(measureDate)) AS years, count(*) FILTER (WHERE averageMonthlyTemp IS NULL) AS missingMonthlyTemp
FROM raw_climate_summary
WHERE measureDate > TIMESTAMP '2016-12-30 00:00:00' AND country IS NOT NULL AND state IS NOT NULL
GROUP BY 1, 2, 3
