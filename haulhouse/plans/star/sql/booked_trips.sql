-- uses: dim_period
SELECT trips.*, year, period, model_id, brand,
       if(year - year(born_at) <= 30, '18-30', '31-50') AS age_band,
       date_diff('hour', started_at, ended_at) * hourly_rate AS pay,
       (SELECT sum(quantity * unit_price) FROM trip_packages WHERE trip_id = trips.trip_id) AS package_revenue
FROM trips
JOIN dim_period ON ended_at >= starts_on::TIMESTAMP AND ended_at <= ends_on::TIMESTAMP
JOIN routes USING (route_id)
JOIN trucks USING (truck_id)
JOIN truck_models USING (model_id)
JOIN employees ON employee_id = driver_id
WHERE brand IS NOT NULL AND year - year(born_at) BETWEEN 18 AND 50
