-- Outbound fares by airport, month and direct flight, with all subtotals.
WITH q AS (SELECT DISTINCT ON (rawFlightQuotesId) * FROM raw_flight_quotes),
r AS (SELECT queryDestinationPlace AS airportId, CAST(date_trunc('month', quoteFirstDepartureDate) AS DATE) AS month, direct, minPrice
      FROM q WHERE queryDestinationPlace <> 'ICN' AND quoteFirstDepartureDate IS NOT NULL AND NOT isnan(minPrice))
SELECT ['airportId,month,direct', 'airportId,month', 'airportId,direct', 'airportId', 'month,direct', 'month', 'direct', 'all']
         [1 + GROUPING(airportId, month, direct)] AS groupedBy,
       airportId, month, direct, count(*) AS quotes, min(minPrice) AS lowestFare, avg(minPrice) AS meanFare
FROM r GROUP BY CUBE (airportId, month, direct)
