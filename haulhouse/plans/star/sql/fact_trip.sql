-- uses: booked_trips
SELECT year, period, truck_id, route_id, age_band, model_id, brand,
       coalesce(sum(package_revenue) FILTER (route_price = top_price) + max(top_price), 0)::DECIMAL(18, 2)
           AS revenue,
       sum(pay)::DECIMAL(18, 2) AS driver_cost,
       (100 * sum(fuel_used))::DECIMAL(18, 2) AS fuel_cost
FROM (
    SELECT *, max(route_price) FILTER (package_revenue IS NOT NULL)
                  OVER (PARTITION BY year, period, truck_id, route_id, age_band) AS top_price
    FROM booked_trips
)
GROUP BY ALL
