-- Newest stored exchange row per three-letter code.
SELECT code, currencyUnit, exchangeId, score, created FROM (
  SELECT *, substr(currencyUnit, 1, 3) AS code,
         row_number() OVER (PARTITION BY substr(currencyUnit, 1, 3) ORDER BY created DESC, exchangeId DESC) AS rn
  FROM exchange_snapshots WHERE currencyUnit IS NOT NULL) WHERE rn = 1
