-- uses: normalize_master
-- A load fails where it writes fewer rows than it has candidates.
WITH people AS (SELECT DISTINCT * EXCLUDE (dated_at) FROM staff_rows),
offered(position, load_name, candidates) AS (
    SELECT 1, 'route', count(DISTINCT row(*COLUMNS('^recorrido_')))
    FROM fleet_master WHERE COLUMNS('^recorrido_ciudad') IS NOT NULL
    UNION ALL SELECT 2, 'brand', count(DISTINCT marca_camion_marca) FROM fleet_master
    UNION ALL SELECT 3, 'employee_type', 2
    UNION ALL SELECT 4, 'package_type', count(DISTINCT row(*COLUMNS('^paquete_(descripcion|.*_max|precio)')))
              FROM fleet_master WHERE paquete_descripcion IS NOT NULL
    UNION ALL SELECT 5, 'order_status', count(DISTINCT orden_trabajo_estado) FROM fleet_master
    UNION ALL SELECT 6, 'material', count(code) FROM cleaned_materials
    UNION ALL SELECT 7, 'task_type', count(DISTINCT tipo_tarea) FROM fleet_master
    UNION ALL SELECT 8, 'truck_model', count(DISTINCT row(*COLUMNS('^(modelo|marca)_')))
              FROM fleet_master WHERE marca_camion_marca IS NOT NULL
    UNION ALL SELECT 9, 'truck', count(*) FROM truck_candidates
    UNION ALL SELECT 10, 'workshop', count(DISTINCT row(*COLUMNS('^taller_')))
              FROM fleet_master WHERE taller_mail IS NOT NULL
    UNION ALL SELECT 11, 'driver', count(*) FROM people WHERE employee_type = 'CHOFER'
    UNION ALL SELECT 12, 'mechanic', count(*) FROM people WHERE employee_type = 'MECANICO'
    UNION ALL SELECT 13, 'task', count(*) FROM task_candidates
    UNION ALL SELECT 14, 'task_material', count(*) FROM task_material_candidates
    UNION ALL SELECT 15, 'trip', count(*) FROM trip_candidates
    UNION ALL SELECT 16, 'trip_package', count(*) FROM package_candidates
    UNION ALL SELECT 17, 'work_order', count(*) FROM accepted_orders
    UNION ALL SELECT 18, 'order_task', count(*) FROM execution_candidates
),
sole_drivers AS (
    SELECT employee_id FROM people WHERE employee_type = 'CHOFER' AND is_valid GROUP BY ALL HAVING count(*) = 1
),
compared AS (
    SELECT *, min(position) FILTER (written < candidates) OVER () AS failure
    FROM (
        SELECT *, if(load_name = 'driver', (SELECT count(*) FROM sole_drivers), row_count) AS written
        FROM offered JOIN normalize_master USING (load_name)
    )
)
SELECT load_name, position,
       CASE WHEN position = failure THEN 'failed' WHEN position > failure THEN 'skipped' ELSE 'done' END AS status,
       if(status = 'done', written, NULL) AS row_count
FROM compared
