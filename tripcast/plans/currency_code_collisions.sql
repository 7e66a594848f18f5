-- Three-letter codes shared by two or more stored units.
SELECT substr(currencyUnit, 1, 3) AS code, list_sort(list(DISTINCT currencyUnit)) AS units, count(*) AS quotes
FROM raw_exchange WHERE currencyUnit IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT currencyUnit) >= 2
