-- uses: booked_trips
SELECT year, period, truck_id, route_id, age_band, count(*) AS trip_count, sum(fuel_used)::BIGINT AS fuel_used,
       sum(pay) AS driver_cost, sum(fuel_used * 100.00) AS fuel_cost
FROM booked_trips
GROUP BY ALL
