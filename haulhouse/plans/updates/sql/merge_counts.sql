-- The audit of a merge with these `outcomes`.
SELECT table_name, count(*) FILTER (outcome = 'stored') AS rows_before, count(*) FILTER (outcome = 'known') AS known,
       count(*) FILTER (outcome = 'added') AS added, rows_before + added AS rows_after,
       if(table_name LIKE 'trip%', coalesce(sum(amount) FILTER (outcome <> 'known'), 0), NULL) AS control_total
FROM unnest(['truck_models', 'trucks', 'routes', 'workshops', 'materials', 'employees', 'repair_tasks',
             'task_materials', 'trips', 'trip_packages', 'work_orders', 'order_tasks']) AS merged(table_name)
LEFT JOIN outcomes USING (table_name)
GROUP BY table_name
