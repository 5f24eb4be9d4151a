-- uses: trip_amounts
SELECT year, period, count(trip_id) AS trip_count, coalesce(sum(package_revenue), 0) AS package_revenue,
       count(DISTINCT order_id) AS order_count, count(order_id) AS task_count
FROM (
    SELECT year, period, trip_id, package_revenue FROM trip_amounts
    UNION ALL BY NAME
    SELECT year(ended_at)::INT AS year, (month(ended_at) + 3) // 4 || 'Q' AS period, order_id
    FROM order_tasks JOIN work_orders USING (order_id)
)
GROUP BY ALL
