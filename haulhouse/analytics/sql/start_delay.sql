SELECT workshop_id, year(planned_at)::INT AS year, (month(planned_at) + 3) // 4 || 'Q' AS period,
       count(*) AS execution_count, count(*) FILTER (delay > 0) AS late_count, avg(delay) AS mean_delay_days,
       list(delay ORDER BY delay)[(9 * count(*) + 9) // 10]::INT AS p90_delay_days
FROM (SELECT *, started_at::DATE - planned_at::DATE AS delay FROM order_tasks)
JOIN work_orders USING (order_id)
WHERE workshop_id IS NOT NULL
GROUP BY ALL
