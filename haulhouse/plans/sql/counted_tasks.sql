SELECT order_tasks.*, workshop_id, truck_id, plate, model_id, workshops.name AS workshop, repair_tasks.name AS task,
       year(ended_at)::INT AS year, (month(ended_at) + 3) // 4 || 'Q' AS period,
       ended_at::DATE - started_at::DATE AS days, estimated_days - days AS deviation,
       days * 8 * hourly_rate AS labour_cost
FROM order_tasks
JOIN work_orders USING (order_id)
JOIN trucks USING (truck_id)
JOIN workshops USING (workshop_id)
JOIN repair_tasks USING (task_id)
JOIN employees ON employee_id = mechanic_id
