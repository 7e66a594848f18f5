-- Lowest priced one-week round trip per airport and usable call.
WITH calls AS (
  SELECT apiCallId, max(writeDate) AS calledAt FROM raw_flight_quotes
  GROUP BY 1 HAVING count(*) >= 30 AND max(writeDate) IS NOT NULL),
q AS (
  SELECT r.apiCallId, calledAt, CASE WHEN isnan(minPrice) THEN NULL ELSE minPrice END AS price,
         queryOriginPlace AS origin, queryDestinationPlace AS dest, quoteFirstDepartureDate AS dep, writeDate
  FROM raw_flight_quotes r JOIN calls USING (apiCallId)),
trips AS (
  SELECT o.dest AS airportId, o.apiCallId, o.calledAt, o.dep, o.price + min(b.price) AS total
  FROM q o JOIN q b ON b.apiCallId = o.apiCallId AND b.origin = o.dest AND b.dep = o.dep + INTERVAL 7 DAY
  WHERE o.dest <> 'ICN' AND o.writeDate > date_trunc('day', o.calledAt)
    AND o.dep > date_trunc('day', o.calledAt) + INTERVAL 173 DAY
    AND o.dep < date_trunc('day', o.calledAt) + INTERVAL 188 DAY
    AND o.price IS NOT NULL AND b.price IS NOT NULL
  GROUP BY o.dest, o.apiCallId, o.calledAt, o.dep, o.price)
SELECT airportId, apiCallId, calledAt, CAST(trunc(min(total)) AS INTEGER) AS lowestFare, arg_min(dep, (total, dep)) AS departure
FROM trips GROUP BY 1, 2, 3
