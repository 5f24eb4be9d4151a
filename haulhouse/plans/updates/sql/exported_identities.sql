-- uses: load_task_material, package_candidates, execution_candidates
-- Every loaded row with its identity spelt out, the person and task that it depends on, and its amount.
WITH sent_trips AS (
    SELECT trip_id, driver_id AS employee_id, route_price AS amount,
           [started_at::TEXT, ended_at::TEXT, fuel_used::TEXT, route_price::TEXT, driver_id::TEXT, route.origin_city,
            route.destination_city, truck.plate] AS identity
    FROM accepted_trips
), loaded(table_name, identity, employee_id, task_id, amount) AS (
    SELECT 'truck_models', [name, tank_capacity::TEXT, load_capacity::TEXT, max_speed::TEXT],
           NULL::BIGINT, NULL::BIGINT, NULL::DECIMAL(38, 2)
    FROM load_truck_model
    UNION ALL SELECT 'trucks', [plate], NULL, NULL, NULL FROM load_truck
    UNION ALL SELECT 'routes', [origin_city, destination_city], NULL, NULL, NULL FROM load_route
    UNION ALL SELECT 'workshops', [email, address], NULL, NULL, NULL FROM load_workshop
    UNION ALL SELECT 'materials', [code], NULL, NULL, NULL FROM load_material
    UNION ALL SELECT 'employees', [employee_id::TEXT], employee_id, NULL, NULL FROM load_employee
    UNION ALL SELECT 'repair_tasks', [task_id::TEXT], NULL, task_id, NULL FROM load_task
    UNION ALL SELECT 'task_materials', [task_id::TEXT, material_code], NULL, task_id, NULL FROM load_task_material
    UNION ALL SELECT 'trips', identity, employee_id, NULL, amount FROM sent_trips
    UNION ALL SELECT 'trip_packages', identity || [kind.name, unit_price::TEXT], employee_id, NULL,
                     quantity::DECIMAL(20) * unit_price
              FROM package_candidates JOIN sent_trips ON sent_trips.trip_id = trip.trip_id
              WHERE quantity IS NOT NULL AND unit_price IS NOT NULL
    UNION ALL SELECT 'work_orders', [ordered_at::TEXT, truck.plate], NULL, NULL, NULL FROM accepted_orders
    UNION ALL SELECT 'order_tasks', [work_order.ordered_at::TEXT, work_order.truck.plate, name, mechanic_id::TEXT,
                                     planned_at::TEXT, started_at::TEXT, ended_at::TEXT], mechanic_id, task_id, NULL
              FROM execution_candidates JOIN load_task USING (task_id)
              WHERE COLUMNS('_at$') IS NOT NULL
)
SELECT loaded.*, national_id, name AS task_name
FROM loaded LEFT JOIN load_employee USING (employee_id) LEFT JOIN load_task USING (task_id)
