-- uses: dated_tasks, order_downtime
SELECT year, period, workshop_id, task_id, truck_id, model_id, brand, downtime_days,
       sum(days * 8 * hourly_rate + coalesce(quantity * material_price, 0))::DECIMAL(18, 2) AS cost,
       (any_value(estimated_days) - trunc(avg(days)))::DECIMAL(12, 2) AS avg_deviation
FROM (SELECT *, ended_at::DATE - started_at::DATE AS days FROM dated_tasks WHERE brand IS NOT NULL)
JOIN workshops USING (workshop_id)
JOIN repair_tasks USING (task_id)
JOIN employees ON employee_id = mechanic_id
JOIN task_materials USING (task_id)
JOIN (SELECT truck_id, year, period, max(downtime_days) AS downtime_days FROM order_downtime GROUP BY ALL)
     USING (truck_id, year, period)
WHERE material_id IS NOT NULL
GROUP BY ALL
