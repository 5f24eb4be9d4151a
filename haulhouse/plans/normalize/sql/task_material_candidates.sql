-- uses: load_material
SELECT tarea_codigo AS task_id, code AS material_code, name AS material_name, price AS material_price
FROM fleet_master JOIN load_material ON code = material_cod
WHERE task_id IS NOT NULL
GROUP BY ALL
