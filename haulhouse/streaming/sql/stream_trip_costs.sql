-- uses: trip_amounts
SELECT truck_id, year, period, plate, count(*) AS trip_count, sum(driver_cost) AS driver_cost,
       sum(fuel_cost) AS fuel_cost
FROM trip_amounts JOIN trucks USING (truck_id)
WHERE born_at IS NOT NULL
GROUP BY ALL
