-- Readable run ids of destinations, numbered by placeId.
SELECT placeId, 'placeMainDesc_' || lpad(CAST(row_number() OVER (ORDER BY placeId) AS VARCHAR), 4, '0') || '_20240130120000' AS id
FROM place_static
