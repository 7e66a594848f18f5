-- Differences between consecutive exact recent means per currency.
WITH q AS (
  SELECT currencyUnit, rawExchangeId, rateDate,
         CASE WHEN regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(t AS DECIMAL(24,8)) END AS rx
  FROM (SELECT *, regexp_replace(replace(basicRate, ',', ''), '^\s+|\s+$', '', 'g') AS t FROM raw_exchange)
  WHERE currencyUnit IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY currencyUnit ORDER BY rateDate DESC NULLS LAST, rawExchangeId DESC) AS rn FROM q),
m AS (
  SELECT currencyUnit, avg(rx) FILTER (WHERE rn <= 5) AS m5, avg(rx) FILTER (WHERE rn <= 10) AS m10,
         avg(rx) FILTER (WHERE rn <= 20) AS m20, avg(rx) FILTER (WHERE rn <= 60) AS m60
  FROM r GROUP BY currencyUnit)
SELECT currencyUnit, CAST(m5 - m10 AS DOUBLE) AS recentNum, CAST(m10 - m20 AS DOUBLE) AS monthNum,
       CAST(m20 - m60 AS DOUBLE) AS quarterNum
FROM m
