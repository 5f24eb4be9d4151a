-- uses: counted_trips, priced_tasks
SELECT plate, sum(revenue) AS revenue, sum(driver_cost) AS driver_cost, sum(fuel_cost) AS fuel_cost,
       sum(repairs) AS maintenance_cost, sum(revenue - driver_cost - fuel_cost - repairs) AS profit
FROM (
    SELECT plate, revenue, driver_cost, fuel_cost, 0 AS repairs FROM counted_trips
    UNION ALL
    SELECT plate, 0, 0, 0, labour_cost + material_cost FROM priced_tasks
)
GROUP BY ALL
