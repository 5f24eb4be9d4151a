-- uses: counted_trips
SELECT year, period, truck_id, route_id, age_band, model_id, brand, count(*) AS trip_count,
       sum(revenue)::DECIMAL(18, 2) AS revenue, sum(driver_cost)::DECIMAL(18, 2) AS driver_cost,
       sum(fuel_cost)::DECIMAL(18, 2) AS fuel_cost
FROM counted_trips LEFT JOIN truck_models USING (model_id)
GROUP BY ALL
