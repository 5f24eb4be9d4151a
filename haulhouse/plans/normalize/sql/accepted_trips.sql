-- uses: trip_candidates, load_employee
SELECT row_number() OVER () AS trip_id, try_cast(trunc(fuel) AS INT) AS fuel_used, * EXCLUDE (fuel)
FROM trip_candidates
WHERE ended_at IS NOT NULL AND fuel_used IS NOT NULL AND route_price IS NOT NULL
  AND (driver_id IS NULL OR driver_id IN (SELECT employee_id FROM load_employee))
