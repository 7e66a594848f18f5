-- Today's rate and the rates one week and one month of quotes ago.
WITH q AS (
  SELECT currencyUnit, rawExchangeId, rateDate,
         CASE WHEN regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(t AS DOUBLE) END AS rate
  FROM (SELECT *, regexp_replace(replace(basicRate, ',', ''), '^\s+|\s+$', '', 'g') AS t FROM raw_exchange)
  WHERE currencyUnit IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY currencyUnit ORDER BY rateDate DESC NULLS LAST, rawExchangeId DESC) AS rn,
             count(*) OVER (PARTITION BY currencyUnit) AS nr FROM q)
SELECT currencyUnit,
       max(rate) FILTER (WHERE rn = 1) AS todayRate, max(rate) FILTER (WHERE rn = least(5, nr)) AS weekAgoRate,
       max(rate) FILTER (WHERE rn = least(20, nr)) AS monthAgoRate,
       max(rateDate) FILTER (WHERE rn = 1) AS todayDate, max(rateDate) FILTER (WHERE rn = least(5, nr)) AS weekAgoDate,
       max(rateDate) FILTER (WHERE rn = least(20, nr)) AS monthAgoDate
FROM r GROUP BY currencyUnit
