-- Every stored row of the newest API call.
WITH w AS (SELECT max(writeDate) AS W FROM raw_flight_quotes),
c AS (SELECT max(apiCallId) AS C FROM raw_flight_quotes, w WHERE writeDate = W)
SELECT rawFlightQuotesId, apiCallId, quoteId, minPrice, direct, carrierIds, queryOriginPlace,
       queryDestinationPlace, quoteFirstDepartureDate, writeDate
FROM raw_flight_quotes q, c WHERE q.apiCallId = c.C
