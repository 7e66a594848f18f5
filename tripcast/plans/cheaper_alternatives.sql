-- For each place, five cheaper places of other regions with the most similar climate.
WITH c AS (SELECT country, state, month(measureDate) AS month, avg(averageMaxTemp) FILTER (isfinite(averageMaxTemp)) AS a,
                  avg(averageMinTemp) FILTER (isfinite(averageMinTemp)) AS b, avg(daysPrecipitationOver00) FILTER (isfinite(daysPrecipitationOver00)) AS d
           FROM raw_climate_summary WHERE measureDate > TIMESTAMP '2016-12-30' AND country IS NOT NULL AND state IS NOT NULL GROUP BY ALL),
w AS (SELECT country, state FROM c WHERE a IS NOT NULL AND b IS NOT NULL AND d IS NOT NULL GROUP BY ALL HAVING count(*) = 12),
f AS (SELECT airportId, flightTodayMinimum AS fare FROM fare_snapshots WHERE airportId IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY airportId ORDER BY created DESC, flightPriceId DESC) = 1),
p AS (SELECT placeId, country, state, fare FROM place_static JOIN f ON airport1 = airportId
      JOIN w ON country = countryCode AND state = coalesce(stateCode, 'no_state') WHERE fare IS NOT NULL),
o AS (SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY country, state ORDER BY fare, placeId) = 1),
dist AS (SELECT x.country AS c1, x.state AS s1, y.country AS c2, y.state AS s2,
                sqrt(sum((x.a - y.a) ** 2 + (x.b - y.b) ** 2 + (x.d - y.d) ** 2) / 36) AS distance
         FROM c x JOIN c y USING (month) GROUP BY ALL)
SELECT p.placeId, CAST(row_number() OVER k AS INTEGER) AS rank, o.placeId AS alternativeId, distance, p.fare, o.fare AS alternativeFare
FROM p JOIN o ON o.fare < p.fare AND (o.country, o.state) <> (p.country, p.state)
JOIN dist ON c1 = p.country AND s1 = p.state AND c2 = o.country AND s2 = o.state
WINDOW k AS (PARTITION BY p.placeId ORDER BY round(distance, 9), o.fare, o.placeId) QUALIFY row_number() OVER k <= 5
