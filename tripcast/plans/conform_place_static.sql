-- Typed destinations with filled state keys, tidy titles and the first key issue.
SELECT placeId, countryCode, coalesce(stateCode, 'no_state') AS stateCode, coalesce(stateName, 'no_state') AS stateName,
       airport1, currencyUnit, regexp_replace(titleEng, '^\s+|\s+$', '', 'g') AS titleEng,
       CASE WHEN airport1 IS NULL OR airport1 = '' THEN 'missing_airport'
            WHEN currencyUnit IS NULL OR currencyUnit = '' THEN 'missing_unit'
            WHEN countryCode IS NULL OR countryCode = '' THEN 'missing_country' END AS issue
FROM place_static
