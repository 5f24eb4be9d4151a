-- Every trip with its period and amounts.
SELECT trips.*, born_at, year(ended_at)::INT AS year, (month(ended_at) + 3) // 4 || 'Q' AS period,
       CASE WHEN year(ended_at) - year(born_at) < 18 THEN 'under 18'
            WHEN year(ended_at) - year(born_at) <= 30 THEN '18-30'
            WHEN year(ended_at) - year(born_at) <= 50 THEN '31-50'
            ELSE 'over 50' END AS age_band,
       coalesce(packages, 0) AS package_revenue, route_price + package_revenue AS revenue,
       date_diff('hour', started_at, ended_at) AS paid_hours, paid_hours * hourly_rate AS driver_cost,
       100 * fuel_used::DECIMAL(38, 2) AS fuel_cost
FROM trips
LEFT JOIN employees ON employee_id = driver_id
LEFT JOIN (SELECT trip_id, sum(quantity * unit_price) AS packages FROM trip_packages GROUP BY ALL) USING (trip_id)
