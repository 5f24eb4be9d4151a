SELECT *, quantile_disc(ml_per_km, 0.5) OVER (PARTITION BY model_id) AS median_ml_per_km
FROM (
    SELECT trip_id, truck_id, model_id, 1000 * fuel_used::BIGINT // km AS ml_per_km
    FROM trips JOIN routes USING (route_id) JOIN trucks USING (truck_id)
    WHERE fuel_used > 0 AND km > 0 AND model_id IS NOT NULL
)
QUALIFY 2 * ml_per_km > 3 * median_ml_per_km
