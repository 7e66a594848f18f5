-- Rate level and trend labels, sentences and score, with exact mean comparisons.
WITH q AS (
  SELECT currencyUnit, rawExchangeId, rateDate,
         CASE WHEN regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(t AS DECIMAL(24,8)) END AS rx
  FROM (SELECT *, regexp_replace(replace(basicRate, ',', ''), '^\s+|\s+$', '', 'g') AS t FROM raw_exchange)
  WHERE currencyUnit IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY currencyUnit ORDER BY rateDate DESC NULLS LAST, rawExchangeId DESC) AS rn FROM q),
s AS (
  SELECT currencyUnit,
         sum(rx) FILTER (WHERE rn <= 5) AS s5, count(rx) FILTER (WHERE rn <= 5) AS c5,
         sum(rx) FILTER (WHERE rn <= 10) AS s10, count(rx) FILTER (WHERE rn <= 10) AS c10,
         sum(rx) FILTER (WHERE rn <= 60) AS s60, count(rx) FILTER (WHERE rn <= 60) AS c60,
         sum(rx) FILTER (WHERE rn <= 500) AS s500, count(rx) FILTER (WHERE rn <= 500) AS c500,
         max(rx) FILTER (WHERE rn = 1) AS todayX
  FROM r GROUP BY currencyUnit),
l AS (
  SELECT *,
    CASE WHEN todayX * c500 < s500 THEN 'low' WHEN todayX * c500 > s500 THEN 'high' ELSE 'fair' END AS level,
    CASE WHEN s5 * c10 > s10 * c5 AND s10 * c60 > s60 * c10 THEN 'rising'
         WHEN s5 * c10 > s10 * c5 THEN 'recent_rise'
         WHEN s5 * c10 < s10 * c5 AND s10 * c60 < s60 * c10 THEN 'falling'
         WHEN s5 * c10 < s10 * c5 THEN 'recent_fall' ELSE 'flat' END AS trend,
    CAST(s5 AS DOUBLE) / c5 - CAST(s500 AS DOUBLE) / c500 AS d
  FROM s)
SELECT currencyUnit, level,
       CASE level WHEN 'low' THEN '환율이 낮은 편이에요.' WHEN 'high' THEN '환율이 높은 편이에요.' ELSE '환율이 적절해요.' END AS levelText,
       trend,
       CASE trend WHEN 'rising' THEN '환율이 계속 오르고 있어요.' WHEN 'recent_rise' THEN '환율이 최근 올랐어요.'
                  WHEN 'falling' THEN '환율이 계속 내리고 있어요.' WHEN 'recent_fall' THEN '환율이 최근 내렸어요.'
                  ELSE '환율이 큰 변화가 없어요.' END AS trendText,
       100 - (CASE WHEN d < 0 THEN 0 ELSE d END) / 2 AS score
FROM l
