-- Typed exchange rows with the first rejection reason.
SELECT rawExchangeId, trim(currencyUnit) AS unit, currencyName,
       CASE WHEN regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(t AS DOUBLE) END AS rate,
       rateDate, writeDate, result,
       CASE WHEN trim(currencyUnit) IS NULL OR trim(currencyUnit) = '' THEN 'missing_unit'
            WHEN rateDate IS NULL THEN 'missing_date'
            WHEN basicRate IS NOT NULL AND NOT regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN 'bad_rate'
            WHEN basicRate IS NULL THEN 'missing_rate'
            WHEN result IS DISTINCT FROM 1 THEN 'failed_fetch' END AS reason
FROM (SELECT *, regexp_replace(replace(basicRate, ',', ''), '^\s+|\s+$', '', 'g') AS t FROM raw_exchange)
