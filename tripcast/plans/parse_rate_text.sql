-- Rate text columns as numbers; anything but a plain decimal number is NULL.
SELECT rawExchangeId,
  CASE WHEN regexp_full_match(a, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(a AS DOUBLE) END AS basicRate,
  CASE WHEN regexp_full_match(b, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(b AS DOUBLE) END AS transferBuying,
  CASE WHEN regexp_full_match(c, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(c AS DOUBLE) END AS transferSelling,
  CASE WHEN regexp_full_match(d, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(d AS DOUBLE) END AS bookRate,
  CASE WHEN regexp_full_match(e, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(e AS DOUBLE) END AS korBasicRate
FROM (SELECT rawExchangeId,
        regexp_replace(replace(basicRate, ',', ''), '^\s+|\s+$', '', 'g') AS a,
        regexp_replace(replace(transferBuying, ',', ''), '^\s+|\s+$', '', 'g') AS b,
        regexp_replace(replace(transferSelling, ',', ''), '^\s+|\s+$', '', 'g') AS c,
        regexp_replace(replace(bookRate, ',', ''), '^\s+|\s+$', '', 'g') AS d,
        regexp_replace(replace(korBasicRate, ',', ''), '^\s+|\s+$', '', 'g') AS e
      FROM raw_exchange)
