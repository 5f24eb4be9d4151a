-- uses: accepted_orders, load_task, load_employee
SELECT tarea_fecha_inicio_planificado AS planned_at, tarea_fecha_inicio AS started_at, tarea_fecha_fin AS ended_at,
       task_id, employee_id AS mechanic_id, work_order
FROM fleet_master
JOIN accepted_orders AS work_order ON ordered_at = orden_trabajo_fecha AND truck.plate = camion_patente
JOIN load_task ON name = tarea_descripcion
JOIN load_employee ON employee_id = mecanico_nro_legajo
GROUP BY ALL
