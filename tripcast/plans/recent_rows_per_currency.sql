-- Newest 500 quotes per currency with their recency rank.
SELECT currencyUnit, CAST(rn AS INTEGER) AS rn, rawExchangeId, rateDate, rate FROM (
  SELECT currencyUnit, rawExchangeId, rateDate,
         CASE WHEN regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(t AS DOUBLE) END AS rate,
         row_number() OVER (PARTITION BY currencyUnit ORDER BY rateDate DESC NULLS LAST, rawExchangeId DESC) AS rn
  FROM (SELECT *, regexp_replace(replace(basicRate, ',', ''), '^\s+|\s+$', '', 'g') AS t FROM raw_exchange)
  WHERE currencyUnit IS NOT NULL) WHERE rn <= 500
