SELECT order_id, truck_id, count(order_task_id) AS task_count, min(started_at) AS first_started_at,
       max(ended_at) AS last_ended_at, (first_started_at::DATE - ordered_at::DATE)::INT AS wait_days,
       (last_ended_at::DATE - first_started_at::DATE)::INT AS downtime_days
FROM work_orders LEFT JOIN order_tasks USING (order_id)
GROUP BY order_id, truck_id, ordered_at
