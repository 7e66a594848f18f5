-- Mean rate over each currency's newest 5, 10, 20, 60 and 500 quotes.
WITH q AS (
  SELECT currencyUnit, rawExchangeId, rateDate,
         CASE WHEN regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(t AS DECIMAL(24,8)) END AS rx
  FROM (SELECT *, regexp_replace(replace(basicRate, ',', ''), '^\s+|\s+$', '', 'g') AS t FROM raw_exchange)
  WHERE currencyUnit IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY currencyUnit ORDER BY rateDate DESC NULLS LAST, rawExchangeId DESC) AS rn FROM q)
SELECT currencyUnit, count(*) AS rows,
       CAST(avg(rx) FILTER (WHERE rn <= 5) AS DOUBLE) AS mv5, CAST(avg(rx) FILTER (WHERE rn <= 10) AS DOUBLE) AS mv10,
       CAST(avg(rx) FILTER (WHERE rn <= 20) AS DOUBLE) AS mv20, CAST(avg(rx) FILTER (WHERE rn <= 60) AS DOUBLE) AS mv60,
       CAST(avg(rx) FILTER (WHERE rn <= 500) AS DOUBLE) AS mv500
FROM r GROUP BY currencyUnit
