SELECT tarea_codigo AS task_id, tarea_descripcion AS name, tarea_tiempo_estimado AS estimated_days,
       tipo_tarea AS task_type
FROM fleet_master
WHERE task_id IS NOT NULL AND length(task_type) <= 255
GROUP BY ALL
