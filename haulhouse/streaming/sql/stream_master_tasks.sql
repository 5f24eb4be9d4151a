SELECT DISTINCT *, (ended_at::DATE - started_at::DATE)::INT AS days
FROM (
    SELECT camion_patente AS plate, orden_trabajo_fecha AS ordered_at, tarea_codigo AS task_id,
           mecanico_nro_legajo AS mechanic_id, tarea_fecha_inicio_planificado AS planned_at,
           tarea_fecha_inicio AS started_at, tarea_fecha_fin AS ended_at
    FROM fleet_master
)
WHERE COLUMNS(*) IS NOT NULL
