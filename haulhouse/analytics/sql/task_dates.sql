-- Each order task with its order, once for every date on which it is in work.
SELECT *, unnest(generate_series(started_at::DATE, ended_at::DATE, INTERVAL 1 DAY))::DATE AS work_date
FROM order_tasks JOIN work_orders USING (order_id)
