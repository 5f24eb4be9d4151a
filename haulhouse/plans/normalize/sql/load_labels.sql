SELECT DISTINCT kind, name
FROM (
    SELECT 'brand' AS kind, marca_camion_marca AS name FROM fleet_master
    UNION ALL SELECT 'order_status', orden_trabajo_estado FROM fleet_master
    UNION ALL SELECT 'task_type', tipo_tarea FROM fleet_master
    UNION ALL SELECT 'employee_type', unnest(['CHOFER', 'MECANICO'])
)
WHERE length(name) <= 255
