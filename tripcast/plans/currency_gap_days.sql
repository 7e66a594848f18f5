-- Runs of calendar days without a usable quote per unit, found by listing every day.
WITH t AS (SELECT *, trim(currencyUnit) AS unit, regexp_replace(replace(basicRate, ',', ''), '^\s+|\s+$', '', 'g') AS text FROM raw_exchange),
u AS (SELECT unit, rateDate, rawExchangeId AS id, CAST(rateDate AS DATE) AS day, CAST(text AS DOUBLE) AS rate FROM t
      WHERE unit <> '' AND rateDate < TIMESTAMP '2024-01-31' AND result = 1
        AND regexp_full_match(text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')),
calendar AS (SELECT unit, CAST(unnest(generate_series(min(day), DATE '2024-01-30', INTERVAL 1 DAY)) AS DATE) AS day FROM u GROUP BY unit),
empty AS (SELECT * FROM calendar ANTI JOIN u USING (unit, day)),
runs AS (SELECT unit, min(day) AS firstDay, max(day) AS lastDay, CAST(count(*) AS INTEGER) AS days
         FROM (SELECT *, day - CAST(row_number() OVER (PARTITION BY unit ORDER BY day) AS INTEGER) AS run FROM empty) GROUP BY unit, run)
SELECT unit, firstDay, lastDay, days,
       (SELECT arg_max(rate, (rateDate, id)) FROM u WHERE u.unit = runs.unit AND day < firstDay) AS rateBefore,
       (SELECT arg_min(rate, (rateDate, id)) FROM u WHERE u.unit = runs.unit AND day > lastDay) AS rateAfter
FROM runs
