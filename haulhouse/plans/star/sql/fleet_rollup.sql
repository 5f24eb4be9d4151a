-- uses: fact_trip_corrected, fact_maintenance_corrected
SELECT year, ['model', 'brand', 'fleet'][1 + grouping(brand) + grouping(model_id)] AS level, brand, model_id,
       count(DISTINCT truck_id) AS trucks, sum(revenue) AS revenue, sum(driving) AS trip_cost,
       sum(repairs) AS maintenance_cost, sum(revenue - driving - repairs) AS profit
FROM (
    SELECT year, brand, model_id, truck_id, revenue, driver_cost + fuel_cost AS driving, 0 AS repairs
    FROM fact_trip_corrected
    UNION ALL
    SELECT year, brand, model_id, truck_id, 0, 0, cost FROM fact_maintenance_corrected
)
GROUP BY year, ROLLUP (brand, model_id)
