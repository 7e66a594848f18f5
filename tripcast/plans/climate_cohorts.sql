-- Tropical or normal cohort per region.
SELECT DISTINCT country, state,
       CASE WHEN country IN ('ID','TH','VM','MY','LA','SG') OR state IN ('HI','GU') THEN 'tropical' ELSE 'normal' END AS cohort
FROM raw_climate_summary WHERE country IS NOT NULL AND state IS NOT NULL
