-- Write delay after the rate time per currency.
SELECT currencyUnit, count(*) AS quotes,
       count(*) FILTER (WHERE writeDate > rateDate + INTERVAL 1 DAY) AS late,
       count(*) FILTER (WHERE writeDate < rateDate) AS early,
       max(CAST(trunc(epoch_us(writeDate) / 3600000000.0 - epoch_us(rateDate) / 3600000000.0) AS BIGINT)) AS maxDelayHours
FROM raw_exchange
WHERE currencyUnit IS NOT NULL AND rateDate IS NOT NULL AND writeDate IS NOT NULL
GROUP BY currencyUnit
