-- uses: booked_trips
SELECT year, period, truck_id, route_id, age_band, route_price, any_value(route_price) + sum(package_revenue) AS revenue
FROM booked_trips
WHERE package_revenue IS NOT NULL
GROUP BY ALL
