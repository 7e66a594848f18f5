-- Every fare in its destination's currency at the newest rate when it was written.
WITH f AS (SELECT DISTINCT ON (rawFlightQuotesId) rawFlightQuotesId, writeDate, CASE WHEN isnan(minPrice) THEN NULL ELSE minPrice END AS price,
                  CASE WHEN queryDestinationPlace = 'ICN' THEN queryOriginPlace ELSE queryDestinationPlace END AS airportId FROM raw_flight_quotes),
p AS (SELECT airport1 AS airportId, upper(trim(currencyUnit)) AS unit, count(*) AS n FROM place_static
      WHERE trim(currencyUnit) <> '' AND airport1 IS NOT NULL GROUP BY 1, 2),
a AS (SELECT airportId, unit FROM p QUALIFY row_number() OVER (PARTITION BY airportId ORDER BY n DESC, unit) = 1),
t AS (SELECT *, regexp_replace(replace(basicRate, ',', ''), '^\s+|\s+$', '', 'g') AS text FROM raw_exchange),
r AS (SELECT upper(trim(currencyUnit)) AS unit, rateDate, arg_max(CAST(text AS DOUBLE), rawExchangeId) AS rate FROM t
      WHERE rateDate IS NOT NULL AND result = 1 AND regexp_full_match(text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND TRY_CAST(text AS DOUBLE) > 0
      GROUP BY 1, 2),
fa AS (SELECT f.*, a.unit FROM f LEFT JOIN a USING (airportId))
SELECT rawFlightQuotesId, airportId, fa.unit, r.rate,
       price / r.rate * coalesce(TRY_CAST(regexp_extract(fa.unit, '\((\d+)\)', 1) AS DOUBLE), 1) AS localPrice
FROM fa ASOF LEFT JOIN r ON fa.unit = r.unit AND fa.writeDate >= r.rateDate
