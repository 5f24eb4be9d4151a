-- uses: load_labels, load_task_material, load_trip, load_trip_package, load_work_order, load_order_task
SELECT 'route' AS load_name, count(*) AS row_count FROM load_route
UNION ALL SELECT 'brand', count(*) FROM load_labels WHERE kind = 'brand'
UNION ALL SELECT 'employee_type', count(*) FROM load_labels WHERE kind = 'employee_type'
UNION ALL SELECT 'package_type', count(*) FROM load_package_type
UNION ALL SELECT 'order_status', count(*) FROM load_labels WHERE kind = 'order_status'
UNION ALL SELECT 'material', count(*) FROM load_material
UNION ALL SELECT 'task_type', count(*) FROM load_labels WHERE kind = 'task_type'
UNION ALL SELECT 'truck_model', count(*) FROM load_truck_model
UNION ALL SELECT 'truck', count(*) FROM load_truck
UNION ALL SELECT 'workshop', count(*) FROM load_workshop
UNION ALL SELECT 'driver', count(*) FROM load_employee WHERE employee_type = 'CHOFER'
UNION ALL SELECT 'mechanic', count(*) FROM load_employee WHERE employee_type = 'MECANICO'
UNION ALL SELECT 'task', count(*) FROM load_task
UNION ALL SELECT 'task_material', count(*) FROM load_task_material
UNION ALL SELECT 'trip', count(*) FROM load_trip
UNION ALL SELECT 'trip_package', count(*) FROM load_trip_package
UNION ALL SELECT 'work_order', count(*) FROM load_work_order
UNION ALL SELECT 'order_task', count(*) FROM load_order_task
