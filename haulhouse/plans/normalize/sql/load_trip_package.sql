-- uses: package_candidates
SELECT trip.truck.plate, trip.started_at, trip.driver_id, kind.name AS package_type, kind.price AS list_price,
       unit_price, quantity
FROM package_candidates
WHERE unit_price IS NOT NULL AND quantity IS NOT NULL
