-- uses: dim_period
WITH branded AS (SELECT truck_id, brand FROM trucks JOIN truck_models USING (model_id))
SELECT 'trips' AS source_table,
       CASE WHEN brand IS NULL THEN 'no_truck'
            WHEN employee_id IS NULL THEN 'no_employee'
            WHEN routes.route_id IS NULL THEN 'no_dimension'
            WHEN period_id IS NULL THEN 'no_period'
            WHEN ended_at > ends_on::TIMESTAMP THEN 'last_day'
            WHEN year(ended_at) - year(born_at) NOT BETWEEN 18 AND 50 THEN 'no_age_band'
            ELSE 'counted' END AS outcome,
       count(*) AS row_count
FROM trips
LEFT JOIN branded USING (truck_id)
LEFT JOIN employees ON employee_id = driver_id
LEFT JOIN routes USING (route_id)
LEFT JOIN dim_period ON ended_at::DATE BETWEEN starts_on AND ends_on
GROUP BY outcome
UNION ALL
SELECT 'order_tasks',
       CASE WHEN work_orders.order_id IS NULL THEN 'no_order'
            WHEN brand IS NULL THEN 'no_truck'
            WHEN employee_id IS NULL THEN 'no_employee'
            WHEN workshops.workshop_id IS NULL OR repair_tasks.task_id IS NULL THEN 'no_dimension'
            WHEN period_id IS NULL THEN 'no_period'
            WHEN ended_at > ends_on::TIMESTAMP THEN 'last_day'
            WHEN NOT EXISTS (FROM task_materials WHERE task_id = order_tasks.task_id AND material_id IS NOT NULL)
                THEN 'no_material'
            ELSE 'counted' END AS outcome,
       count(*)
FROM order_tasks
LEFT JOIN work_orders USING (order_id)
LEFT JOIN branded USING (truck_id)
LEFT JOIN employees ON employee_id = mechanic_id
LEFT JOIN workshops USING (workshop_id)
LEFT JOIN repair_tasks USING (task_id)
LEFT JOIN dim_period ON ended_at::DATE BETWEEN starts_on AND ends_on
GROUP BY outcome
