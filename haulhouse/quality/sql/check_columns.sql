WITH columns AS (
    SELECT column_name, column_type,
           CASE column_name WHEN 'tipo_tarea' THEN 'tarea' WHEN 'marca_camion_marca' THEN 'modelo'
                ELSE split_part(column_name, '_', 1) END AS column_group
    FROM (DESCRIBE fleet_master)
),
cells AS (
    SELECT *, count(value) OVER (PARTITION BY line, column_group) > 0 AS in_group
    FROM columns
    LEFT JOIN (
        FROM (SELECT row_number() OVER () AS line, COLUMNS(*)::VARCHAR FROM fleet_master)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (line))))
    ) USING (column_name)
)
SELECT column_name, count(*) FILTER (in_group) AS group_rows,
       count(*) FILTER (in_group AND value IS NULL) AS missing_rows,
       count(*) FILTER (length(value) > if(column_name = 'material_cod', 100, 255)) AS too_long_rows,
       count(*) FILTER (column_name = 'viaje_consumo_combustible'
                        AND (value NOT LIKE '%.00' OR try_cast(value AS DOUBLE) NOT BETWEEN -2147483648 AND 2147483647))
           AS unfit_rows
FROM cells
GROUP BY ALL
