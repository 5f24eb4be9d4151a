SELECT employee_id, date_trunc('month', ended_at)::DATE AS month, sum(driving)::BIGINT AS driving_hours,
       sum(repairing)::BIGINT AS workshop_hours, sum((driving + repairing) * hourly_rate) AS labour_cost
FROM (
    SELECT driver_id AS employee_id, ended_at, date_diff('hour', started_at, ended_at) AS driving, 0 AS repairing
    FROM trips
    UNION ALL
    SELECT mechanic_id, ended_at, 0, 8 * (ended_at::DATE - started_at::DATE) FROM order_tasks
)
JOIN employees USING (employee_id)
GROUP BY ALL
