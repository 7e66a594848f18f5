-- Exchange summary as computed at noon of each day from 2023-11-01 to 2024-01-30.
WITH d AS (
  SELECT CAST(g.day AS DATE) AS day, CAST(g.day AS TIMESTAMP) + INTERVAL 12 HOUR AS noon
  FROM generate_series(TIMESTAMP '2023-11-01', TIMESTAMP '2024-01-30', INTERVAL 1 DAY) AS g(day)),
q AS (
  SELECT day, noon, currencyUnit, rawExchangeId, rateDate, currencyName,
         CASE WHEN regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(t AS DOUBLE) END AS rate,
         CASE WHEN regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(t AS DECIMAL(24,8)) END AS rx
  FROM (SELECT d.day, d.noon, x.*, regexp_replace(replace(x.basicRate, ',', ''), '^\s+|\s+$', '', 'g') AS t
        FROM d JOIN raw_exchange x ON x.writeDate IS NOT NULL AND x.writeDate <= d.noon)
  WHERE currencyUnit IS NOT NULL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY day, currencyUnit ORDER BY rateDate DESC NULLS LAST, rawExchangeId DESC) AS rn,
         count(*) OVER (PARTITION BY day, currencyUnit) AS nr
  FROM q),
s AS (
  SELECT day, noon, currencyUnit,
         sum(rx) FILTER (WHERE rn <= 5) AS s5, count(rx) FILTER (WHERE rn <= 5) AS c5,
         sum(rx) FILTER (WHERE rn <= 10) AS s10, count(rx) FILTER (WHERE rn <= 10) AS c10,
         sum(rx) FILTER (WHERE rn <= 60) AS s60, count(rx) FILTER (WHERE rn <= 60) AS c60,
         sum(rx) FILTER (WHERE rn <= 500) AS s500, count(rx) FILTER (WHERE rn <= 500) AS c500,
         max(rate) FILTER (WHERE rn = 1) AS todayRate,
         max(rx) FILTER (WHERE rn = 1) AS todayX,
         max(rate) FILTER (WHERE rn = least(5, nr)) AS weekAgoRate,
         max(rate) FILTER (WHERE rn = least(20, nr)) AS monthAgoRate,
         max(currencyName) FILTER (WHERE rn = 1) AS currencyName
  FROM r GROUP BY day, noon, currencyUnit),
l AS (
  SELECT *,
    CASE WHEN todayX * c500 < s500 THEN '환율이 낮은 편이에요.'
         WHEN todayX * c500 > s500 THEN '환율이 높은 편이에요.'
         ELSE '환율이 적절해요.' END AS lv,
    CASE WHEN s5 * c10 > s10 * c5 AND s10 * c60 > s60 * c10 THEN '환율이 계속 오르고 있어요.'
         WHEN s5 * c10 > s10 * c5 THEN '환율이 최근 올랐어요.'
         WHEN s5 * c10 < s10 * c5 AND s10 * c60 < s60 * c10 THEN '환율이 계속 내리고 있어요.'
         WHEN s5 * c10 < s10 * c5 THEN '환율이 최근 내렸어요.'
         ELSE '환율이 큰 변화가 없어요.' END AS tr,
    CAST(s5 AS DOUBLE) / c5 - CAST(s500 AS DOUBLE) / c500 AS d
  FROM s)
SELECT day, 'exchange_' || lpad(CAST(row_number() OVER (PARTITION BY day ORDER BY currencyUnit) AS VARCHAR), 4, '0') || '_' || strftime(noon, '%Y%m%d%H%M%S') AS exchangeId,
       currencyUnit, currencyName, CAST(NULL AS VARCHAR) AS rateTitle, lv || ' ' || tr AS rateDescription,
       100 - (CASE WHEN d < 0 THEN 0 ELSE d END) / 2 AS score, todayRate, weekAgoRate, monthAgoRate,
       noon AS created, CAST(day AS TIMESTAMP) AS dateToShow
FROM l
