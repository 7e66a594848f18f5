-- Distinct quotes with normalised airports, NaN prices as NULL and the first rejection reason.
WITH d AS (SELECT DISTINCT ON (rawFlightQuotesId) * FROM raw_flight_quotes),
n AS (SELECT *, upper(trim(queryOriginPlace)) AS origin, upper(trim(queryDestinationPlace)) AS destination,
             CASE WHEN isnan(minPrice) THEN NULL ELSE minPrice END AS price FROM d)
SELECT rawFlightQuotesId, apiCallId, quoteId, origin, destination, price, direct, quoteFirstDepartureDate, writeDate,
       CASE WHEN writeDate IS NULL THEN 'missing_write'
            WHEN origin IS NULL OR origin = '' OR destination IS NULL OR destination = '' THEN 'missing_airport'
            WHEN quoteFirstDepartureDate IS NULL THEN 'missing_departure'
            WHEN price IS NULL THEN 'missing_price' WHEN price <= 0 THEN 'bad_price' END AS reason
FROM n
