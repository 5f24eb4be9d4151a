-- uses: counted_trips
SELECT year, period, truck_id, route_id, count(*) AS trip_count, sum(revenue) AS revenue,
       sum(driver_cost) AS driver_cost, sum(fuel_cost) AS fuel_cost
FROM counted_trips
GROUP BY ALL
