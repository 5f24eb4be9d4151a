-- uses: staff_rows
SELECT 'employee' AS entity, employee_id AS key_value, count(DISTINCT version) AS versions,
       count(*) AS occurrences, count(DISTINCT employee_type) = 2 AS both_roles
FROM (SELECT * EXCLUDE (dated_at) FROM staff_rows) AS version
GROUP BY employee_id
HAVING versions > 1
UNION ALL
SELECT 'task', tarea_codigo, count(DISTINCT (tarea_descripcion, tipo_tarea, tarea_tiempo_estimado)) AS versions,
       count(*), false
FROM fleet_master
WHERE tarea_codigo IS NOT NULL
GROUP BY tarea_codigo
HAVING versions > 1
