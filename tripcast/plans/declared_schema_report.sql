-- Key and short-text length checks of every declared table.
SELECT 'raw_exchange' AS "table", count(*) AS rows, count(*) FILTER (WHERE rawExchangeId IS NULL) AS nullKeys,
       (SELECT count(*) FROM (SELECT rawExchangeId FROM raw_exchange WHERE rawExchangeId IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS duplicateKeys,
       count(*) FILTER (WHERE length(rawExchangeId) > 100) + count(*) FILTER (WHERE length(currencyUnit) > 100) + count(*) FILTER (WHERE length(currencyName) > 100) + count(*) FILTER (WHERE length(transferBuying) > 100) + count(*) FILTER (WHERE length(transferSelling) > 100) + count(*) FILTER (WHERE length(basicRate) > 100) + count(*) FILTER (WHERE length(bookRate) > 100) + count(*) FILTER (WHERE length(yearRate) > 100) + count(*) FILTER (WHERE length(tenDaysRate) > 100) + count(*) FILTER (WHERE length(korBasicRate) > 100) + count(*) FILTER (WHERE length(korBookRate) > 100) AS overlong
FROM raw_exchange
UNION ALL
SELECT 'raw_flight_quotes' AS "table", count(*) AS rows, count(*) FILTER (WHERE rawFlightQuotesId IS NULL) AS nullKeys,
       (SELECT count(*) FROM (SELECT rawFlightQuotesId FROM raw_flight_quotes WHERE rawFlightQuotesId IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS duplicateKeys,
       count(*) FILTER (WHERE length(rawFlightQuotesId) > 100) + count(*) FILTER (WHERE length(apiCallId) > 100) + count(*) FILTER (WHERE length(queryOriginPlace) > 100) + count(*) FILTER (WHERE length(queryDestinationPlace) > 100) AS overlong
FROM raw_flight_quotes
UNION ALL
SELECT 'raw_climate_summary' AS "table", count(*) AS rows, count(*) FILTER (WHERE rawWeatherGlobalSummaryId IS NULL) AS nullKeys,
       (SELECT count(*) FROM (SELECT rawWeatherGlobalSummaryId FROM raw_climate_summary WHERE rawWeatherGlobalSummaryId IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS duplicateKeys,
       count(*) FILTER (WHERE length(rawWeatherGlobalSummaryId) > 100) + count(*) FILTER (WHERE length(station) > 100) + count(*) FILTER (WHERE length(country) > 100) + count(*) FILTER (WHERE length(state) > 100) AS overlong
FROM raw_climate_summary
UNION ALL
SELECT 'raw_seoul_weather' AS "table", count(*) AS rows, count(*) FILTER (WHERE rawWeatherSeoulId IS NULL) AS nullKeys,
       (SELECT count(*) FROM (SELECT rawWeatherSeoulId FROM raw_seoul_weather WHERE rawWeatherSeoulId IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS duplicateKeys,
       count(*) FILTER (WHERE length(rawWeatherSeoulId) > 100) + count(*) FILTER (WHERE length(waterfallKor) > 100) + count(*) FILTER (WHERE length(waterfallEng) > 100) + count(*) FILTER (WHERE length(windDirectionKor) > 100) + count(*) FILTER (WHERE length(windDirectionEng) > 100) AS overlong
FROM raw_seoul_weather
UNION ALL
SELECT 'place_static' AS "table", count(*) AS rows, count(*) FILTER (WHERE placeId IS NULL) AS nullKeys,
       (SELECT count(*) FROM (SELECT placeId FROM place_static WHERE placeId IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS duplicateKeys,
       count(*) FILTER (WHERE length(placeId) > 100) + count(*) FILTER (WHERE length(countryName) > 100) + count(*) FILTER (WHERE length(currencyName) > 100) + count(*) FILTER (WHERE length(titleKor) > 100) + count(*) FILTER (WHERE length(titleEng) > 100) + count(*) FILTER (WHERE length(countryCode) > 100) + count(*) FILTER (WHERE length(stateCode) > 100) + count(*) FILTER (WHERE length(stateName) > 100) + count(*) FILTER (WHERE length(airport1) > 100) + count(*) FILTER (WHERE length(currencyUnit) > 100) AS overlong
FROM place_static
UNION ALL
SELECT 'weather_snapshots' AS "table", count(*) AS rows, count(*) FILTER (WHERE weatherId IS NULL) AS nullKeys,
       (SELECT count(*) FROM (SELECT weatherId FROM weather_snapshots WHERE weatherId IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS duplicateKeys,
       count(*) FILTER (WHERE length(weatherId) > 100) + count(*) FILTER (WHERE length(country) > 100) + count(*) FILTER (WHERE length(state) > 100) + count(*) FILTER (WHERE length(reasonBad) > 100) + count(*) FILTER (WHERE length(compareTempSeoul) > 100) AS overlong
FROM weather_snapshots
UNION ALL
SELECT 'exchange_snapshots' AS "table", count(*) AS rows, count(*) FILTER (WHERE exchangeId IS NULL) AS nullKeys,
       (SELECT count(*) FROM (SELECT exchangeId FROM exchange_snapshots WHERE exchangeId IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS duplicateKeys,
       count(*) FILTER (WHERE length(exchangeId) > 100) + count(*) FILTER (WHERE length(currencyUnit) > 100) + count(*) FILTER (WHERE length(currencyName) > 100) AS overlong
FROM exchange_snapshots
UNION ALL
SELECT 'fare_snapshots' AS "table", count(*) AS rows, count(*) FILTER (WHERE flightPriceId IS NULL) AS nullKeys,
       (SELECT count(*) FROM (SELECT flightPriceId FROM fare_snapshots WHERE flightPriceId IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS duplicateKeys,
       count(*) FILTER (WHERE length(flightPriceId) > 100) + count(*) FILTER (WHERE length(airportId) > 100) AS overlong
FROM fare_snapshots
