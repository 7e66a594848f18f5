-- Station-month rows after the cutoff with calendar month and year.
SELECT rawWeatherGlobalSummaryId, station, country, state, measureDate,
       CAST(month(measureDate) AS INTEGER) AS month, CAST(year(measureDate) AS INTEGER) AS year
FROM raw_climate_summary WHERE measureDate > TIMESTAMP '2016-12-30 00:00:00'
