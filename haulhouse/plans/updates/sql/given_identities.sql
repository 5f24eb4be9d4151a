-- Every given row with its identity spelt out, once `merged_staff` and `merged_tasks` hold the people and tasks.
WITH given_trips AS (
    SELECT trip_id, route_price,
           [started_at::TEXT, ended_at::TEXT, fuel_used::TEXT, route_price::TEXT, employee_id::TEXT, origin_city,
            destination_city, plate] AS identity
    FROM trips
    LEFT JOIN merged_staff ON employee_id = driver_id
    LEFT JOIN routes USING (route_id)
    LEFT JOIN trucks USING (truck_id)
), given_orders AS (
    SELECT order_id, [ordered_at::TEXT, plate] AS identity FROM work_orders LEFT JOIN trucks USING (truck_id)
)
SELECT 'truck_models' AS table_name, [name, tank_capacity::TEXT, load_capacity::TEXT, max_speed::TEXT] AS identity,
       NULL::DECIMAL(38, 2) AS amount
FROM truck_models
UNION ALL SELECT 'trucks', [plate], NULL FROM trucks
UNION ALL SELECT 'routes', [origin_city, destination_city], NULL FROM routes
UNION ALL SELECT 'workshops', [email, address], NULL FROM workshops
UNION ALL SELECT 'materials', [code], NULL FROM materials
UNION ALL SELECT 'employees', [employee_id::TEXT], NULL FROM employees
UNION ALL SELECT 'repair_tasks', [task_id::TEXT], NULL FROM repair_tasks
UNION ALL SELECT 'task_materials', [merged_tasks.task_id::TEXT, code], NULL
          FROM task_materials LEFT JOIN merged_tasks USING (task_id) LEFT JOIN materials USING (material_id)
UNION ALL SELECT 'trips', identity, route_price FROM given_trips
UNION ALL SELECT 'trip_packages', identity || [package_type, unit_price::TEXT], quantity::DECIMAL(20) * unit_price
          FROM trip_packages LEFT JOIN given_trips USING (trip_id)
UNION ALL SELECT 'work_orders', identity, NULL FROM given_orders
UNION ALL SELECT 'order_tasks',
                 identity || [task_name, employee_id::TEXT, planned_at::TEXT, started_at::TEXT, ended_at::TEXT], NULL
          FROM order_tasks
          LEFT JOIN given_orders USING (order_id)
          LEFT JOIN merged_tasks USING (task_id)
          LEFT JOIN merged_staff ON employee_id = mechanic_id
