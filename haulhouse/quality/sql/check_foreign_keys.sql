WITH links(child_table, child_column, parent) AS (
    VALUES ('trucks', 'model_id', 'truck_models'), ('task_materials', 'task_id', 'repair_tasks'),
           ('trips', 'driver_id', 'employees'), ('trips', 'route_id', 'routes'), ('trips', 'truck_id', 'trucks'),
           ('trip_packages', 'trip_id', 'trips'),
           ('work_orders', 'truck_id', 'trucks'), ('work_orders', 'workshop_id', 'workshops'),
           ('order_tasks', 'order_id', 'work_orders'), ('order_tasks', 'task_id', 'repair_tasks'),
           ('order_tasks', 'mechanic_id', 'employees')
),
ids(parent, id) AS (
    SELECT 'truck_models', model_id FROM truck_models
    UNION ALL SELECT 'repair_tasks', task_id FROM repair_tasks
    UNION ALL SELECT 'employees', employee_id FROM employees
    UNION ALL SELECT 'routes', route_id FROM routes
    UNION ALL SELECT 'trucks', truck_id FROM trucks
    UNION ALL SELECT 'trips', trip_id FROM trips
    UNION ALL SELECT 'workshops', workshop_id FROM workshops
    UNION ALL SELECT 'work_orders', order_id FROM work_orders
),
pointers AS (
    FROM (
        SELECT 'trucks' AS child_table, model_id FROM trucks
        UNION ALL BY NAME SELECT 'task_materials' AS child_table, task_id FROM task_materials
        UNION ALL BY NAME SELECT 'trips' AS child_table, driver_id, route_id, truck_id FROM trips
        UNION ALL BY NAME SELECT 'trip_packages' AS child_table, trip_id FROM trip_packages
        UNION ALL BY NAME SELECT 'work_orders' AS child_table, truck_id, workshop_id FROM work_orders
        UNION ALL BY NAME SELECT 'order_tasks' AS child_table, order_id, task_id, mechanic_id FROM order_tasks
    ) UNPIVOT INCLUDE NULLS (value FOR child_column IN (COLUMNS('_id$')))
)
SELECT child_table, child_column, count(pointers.child_table) AS child_rows, child_rows - count(value) AS null_rows,
       count(value) - count(id) AS orphan_rows, count(DISTINCT value) FILTER (id IS NULL) AS orphan_keys,
       orphan_rows = 0 AS passed
FROM links
LEFT JOIN pointers USING (child_table, child_column)
LEFT JOIN ids ON ids.parent = links.parent AND id = value
GROUP BY child_table, child_column
