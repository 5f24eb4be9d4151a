-- uses: trip_amounts
SELECT year, period, age_band, count(DISTINCT driver_id) AS drivers, count(*) AS trip_count,
       sum(paid_hours)::BIGINT AS paid_hours, sum(driver_cost) AS driver_cost,
       sum(driver_cost)::DOUBLE / count(*) AS cost_per_trip
FROM trip_amounts
WHERE born_at IS NOT NULL
GROUP BY ALL
