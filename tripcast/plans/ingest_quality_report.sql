-- Row counts per input table and rejection reason across the conform jobs.
SELECT 'raw_exchange' AS source, coalesce(reason, 'valid') AS reason, count(*) AS rows
FROM (
SELECT rawExchangeId, trim(currencyUnit) AS unit, currencyName,
       CASE WHEN regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(t AS DOUBLE) END AS rate,
       rateDate, writeDate, result,
       CASE WHEN trim(currencyUnit) IS NULL OR trim(currencyUnit) = '' THEN 'missing_unit'
            WHEN rateDate IS NULL THEN 'missing_date'
            WHEN basicRate IS NOT NULL AND NOT regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN 'bad_rate'
            WHEN basicRate IS NULL THEN 'missing_rate'
            WHEN result IS DISTINCT FROM 1 THEN 'failed_fetch' END AS reason
FROM (SELECT *, regexp_replace(replace(basicRate, ',', ''), '^\s+|\s+$', '', 'g') AS t FROM raw_exchange)
) GROUP BY 1, 2
UNION ALL
SELECT 'raw_flight_quotes' AS source, coalesce(reason, 'valid') AS reason, count(*) AS rows
FROM (
WITH d AS (SELECT DISTINCT ON (rawFlightQuotesId) * FROM raw_flight_quotes),
n AS (SELECT *, upper(trim(queryOriginPlace)) AS origin, upper(trim(queryDestinationPlace)) AS destination,
             CASE WHEN isnan(minPrice) THEN NULL ELSE minPrice END AS price FROM d)
SELECT rawFlightQuotesId, apiCallId, quoteId, origin, destination, price, direct, quoteFirstDepartureDate, writeDate,
       CASE WHEN writeDate IS NULL THEN 'missing_write'
            WHEN origin IS NULL OR origin = '' OR destination IS NULL OR destination = '' THEN 'missing_airport'
            WHEN quoteFirstDepartureDate IS NULL THEN 'missing_departure'
            WHEN price IS NULL THEN 'missing_price' WHEN price <= 0 THEN 'bad_price' END AS reason
FROM n
) GROUP BY 1, 2
UNION ALL
SELECT 'raw_climate_summary' AS source, coalesce(reason, 'valid') AS reason, count(*) AS rows
FROM (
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
) GROUP BY 1, 2
UNION ALL
SELECT 'raw_seoul_weather' AS source, coalesce(reason, 'valid') AS reason, count(*) AS rows
FROM (
SELECT rawWeatherSeoulId, temperature,
       CASE WHEN temperatureMax = -999.0 THEN NULL ELSE temperatureMax END AS temperatureMax,
       coalesce(temperatureMax = -999.0, false) AS marker, writeDate, forcastDate,
       CASE WHEN writeDate IS NULL THEN 'missing_write' WHEN temperatureMax = -999.0 THEN 'marker'
            WHEN temperature IS NULL THEN 'missing_temperature' END AS reason
FROM raw_seoul_weather
) GROUP BY 1, 2
UNION ALL
SELECT 'place_static' AS source, coalesce(issue, 'valid') AS reason, count(*) AS rows
FROM (
SELECT placeId, countryCode, coalesce(stateCode, 'no_state') AS stateCode, coalesce(stateName, 'no_state') AS stateName,
       airport1, currencyUnit, regexp_replace(titleEng, '^\s+|\s+$', '', 'g') AS titleEng,
       CASE WHEN airport1 IS NULL OR airport1 = '' THEN 'missing_airport'
            WHEN currencyUnit IS NULL OR currencyUnit = '' THEN 'missing_unit'
            WHEN countryCode IS NULL OR countryCode = '' THEN 'missing_country' END AS issue
FROM place_static
) GROUP BY 1, 2
