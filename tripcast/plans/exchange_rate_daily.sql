-- Closing, low and high rate and quote count per currency and rate day.
WITH q AS (
  SELECT currencyUnit, rawExchangeId, rateDate,
         CASE WHEN regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(t AS DOUBLE) END AS rate
  FROM (SELECT *, regexp_replace(replace(basicRate, ',', ''), '^\s+|\s+$', '', 'g') AS t FROM raw_exchange)
  WHERE currencyUnit IS NOT NULL AND rateDate IS NOT NULL)
SELECT currencyUnit, CAST(rateDate AS DATE) AS day,
       max(rate) FILTER (WHERE rn = 1) AS closeRate, min(rate) AS lowRate, max(rate) AS highRate, count(*) AS quotes
FROM (SELECT *, row_number() OVER (PARTITION BY currencyUnit, CAST(rateDate AS DATE)
                                   ORDER BY rate IS NULL, rateDate DESC, rawExchangeId DESC) AS rn FROM q)
GROUP BY 1, 2
