SELECT column_name, rtrim(lower(spelling), ' ') AS folded, count(*) AS spellings, sum(uses)::BIGINT AS row_count,
       first(spelling ORDER BY uses DESC, spelling) AS usual_spelling, max(uses) AS usual_rows
FROM (
    SELECT column_name, spelling, count(*) AS uses
    FROM fleet_master UNPIVOT (spelling FOR column_name IN (
        camion_patente, marca_camion_marca, modelo_camion, recorrido_ciudad_origen, recorrido_ciudad_destino,
        paquete_descripcion, taller_mail, tarea_descripcion, material_cod))
    GROUP BY ALL
)
GROUP BY ALL
HAVING count(*) > 1
