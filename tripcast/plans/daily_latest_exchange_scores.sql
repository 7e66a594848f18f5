-- Score shown per currency and display day.
SELECT currencyUnit, dateToShow, score, todayRate, created FROM (
  SELECT *, row_number() OVER (PARTITION BY currencyUnit, dateToShow ORDER BY created DESC, exchangeId DESC) AS rn
  FROM exchange_snapshots WHERE currencyUnit IS NOT NULL) WHERE rn = 1
