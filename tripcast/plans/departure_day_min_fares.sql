-- Cheapest outbound quote per destination and departure day in the newest call.
WITH w AS (SELECT max(writeDate) AS W FROM raw_flight_quotes),
c AS (SELECT max(apiCallId) AS C FROM raw_flight_quotes, w WHERE writeDate = W)
SELECT queryDestinationPlace, CAST(quoteFirstDepartureDate AS DATE) AS day, min(minPrice) AS minPrice,
       count(*) AS quotes
FROM raw_flight_quotes q, c
WHERE q.apiCallId = c.C AND queryOriginPlace = 'ICN' AND queryDestinationPlace IS NOT NULL
  AND quoteFirstDepartureDate IS NOT NULL AND minPrice IS NOT NULL AND NOT isnan(minPrice)
GROUP BY 1, 2
