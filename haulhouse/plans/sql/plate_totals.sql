-- uses: fact_trip, fact_maintenance
SELECT plate, count(revenue) AS trip_cells, count(cost) AS maintenance_cells,
       coalesce(sum(revenue), 0) AS revenue, coalesce(sum(driver_cost), 0) AS driver_cost,
       coalesce(sum(fuel_cost), 0) AS fuel_cost, coalesce(sum(cost), 0) AS maintenance_cost,
       max(downtime_days) AS max_downtime_days
FROM (FROM fact_trip UNION ALL BY NAME FROM fact_maintenance)
JOIN trucks USING (truck_id)
GROUP BY ALL
