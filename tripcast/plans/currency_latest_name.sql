-- Name on each currency's newest quote and the number of names it carried.
SELECT currencyUnit,
       max(currencyName) FILTER (WHERE rn = 1) AS currencyName, count(DISTINCT currencyName) AS names
FROM (SELECT *, row_number() OVER (PARTITION BY currencyUnit ORDER BY rateDate DESC NULLS LAST, rawExchangeId DESC) AS rn
      FROM raw_exchange WHERE currencyUnit IS NOT NULL)
GROUP BY currencyUnit
