-- Every outbound quote of the newest call with every return 7 to 10 days later.
WITH w AS (SELECT max(writeDate) AS W FROM raw_flight_quotes),
c AS (SELECT max(apiCallId) AS C FROM raw_flight_quotes, w WHERE writeDate = W),
q AS (SELECT queryOriginPlace AS o, queryDestinationPlace AS d, CAST(quoteFirstDepartureDate AS DATE) AS day, minPrice AS price
      FROM raw_flight_quotes, c WHERE apiCallId = C AND NOT isnan(minPrice) AND quoteFirstDepartureDate IS NOT NULL),
t AS (SELECT a.d AS airportId, a.day AS departureDay, a.price + b.price AS price, CAST(b.day - a.day AS INTEGER) AS stay
      FROM q a JOIN q b ON b.o = a.d AND b.day - a.day BETWEEN 7 AND 10 WHERE a.d <> 'ICN')
SELECT airportId, departureDay, min(price) AS price, arg_min(stay, (price, stay)) AS stayDays,
       min(price) FILTER (stay = 7) AS shortestStayPrice
FROM t GROUP BY 1, 2
