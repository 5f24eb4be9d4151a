-- uses: fact_trip, fact_maintenance
SELECT plate, sum(revenue - driver_cost - fuel_cost - cost) AS profit
FROM fact_trip JOIN fact_maintenance USING (truck_id) JOIN trucks USING (truck_id)
GROUP BY ALL
