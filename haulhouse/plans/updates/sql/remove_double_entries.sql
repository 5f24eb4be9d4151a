WITH first_trips AS (
    SELECT trip_id, min(trip_id) OVER (
        PARTITION BY started_at, ended_at, fuel_used, route_price, driver_id, route_id, truck_id) AS kept_id
    FROM trips
), first_orders AS (
    SELECT order_id, min(order_id) OVER (PARTITION BY ordered_at, truck_id, workshop_id, status) AS kept_id
    FROM work_orders
), first_tasks AS (
    SELECT order_task_id, order_id, kept_id AS new_order_id, min(order_task_id) OVER (
        PARTITION BY planned_at, started_at, ended_at, coalesce(kept_id, order_id), task_id, mechanic_id) AS first_id
    FROM order_tasks LEFT JOIN first_orders USING (order_id)
)
SELECT 'trips' AS table_name, trip_id AS row_id, 'removed' AS action, kept_id FROM first_trips WHERE trip_id > kept_id
UNION ALL
SELECT 'work_orders', order_id, 'removed', kept_id FROM first_orders WHERE order_id > kept_id
UNION ALL
SELECT 'trip_packages', trip_package_id, 'moved', kept_id
FROM trip_packages JOIN first_trips USING (trip_id) WHERE trip_id > kept_id
UNION ALL
SELECT 'order_tasks', order_task_id, 'removed', first_id FROM first_tasks WHERE order_task_id > first_id
UNION ALL
SELECT 'order_tasks', order_task_id, 'moved', new_order_id
FROM first_tasks WHERE order_task_id = first_id AND order_id > new_order_id
