-- uses: cleaned_materials
WITH keys(lookup, versions) AS (
    SELECT 'route', count(DISTINCT (recorrido_precio, recorrido_km))
    FROM fleet_master WHERE COLUMNS('^recorrido_') IS NOT NULL
    GROUP BY recorrido_ciudad_origen, recorrido_ciudad_destino
    UNION ALL
    SELECT 'truck_model', count(DISTINCT marca_camion_marca)
    FROM fleet_master WHERE COLUMNS('^(modelo|marca)_') IS NOT NULL
    GROUP BY modelo_camion, modelo_capacidad_tanque, modelo_capacidad_carga, modelo_velocidad_max
    UNION ALL
    SELECT 'truck', count(DISTINCT row(*COLUMNS('^camion_')))
    FROM fleet_master WHERE COLUMNS('^camion_') IS NOT NULL
    GROUP BY camion_patente
    UNION ALL
    SELECT 'package_type', count(DISTINCT row(*COLUMNS('^paquete_(.*_max|precio)')))
    FROM fleet_master WHERE COLUMNS('^paquete_(descripcion|.*_max|precio)') IS NOT NULL
    GROUP BY paquete_descripcion
    UNION ALL
    SELECT 'material', count(*) FROM cleaned_materials WHERE COLUMNS(*) IS NOT NULL GROUP BY code
    UNION ALL
    SELECT 'task', count(DISTINCT tarea_codigo)
    FROM fleet_master WHERE tarea_codigo IS NOT NULL AND tarea_descripcion IS NOT NULL
    GROUP BY tarea_descripcion
    UNION ALL
    SELECT 'workshop', count(DISTINCT row(*COLUMNS('^taller_')))
    FROM fleet_master WHERE COLUMNS('^taller_') IS NOT NULL
    GROUP BY taller_mail, taller_direccion
    UNION ALL
    SELECT 'work_order', count(DISTINCT (orden_trabajo_estado, taller_mail, taller_direccion))
    FROM fleet_master WHERE COLUMNS('^(orden_|camion_patente|taller_mail|taller_direccion)') IS NOT NULL
    GROUP BY orden_trabajo_fecha, camion_patente
)
SELECT lookup, count(versions) AS key_count, count(*) FILTER (versions > 1) AS ambiguous_keys,
       coalesce(max(versions), 0) AS max_versions
FROM unnest(['route', 'truck_model', 'truck', 'package_type', 'material', 'task', 'workshop', 'work_order'])
     AS lookups(lookup)
LEFT JOIN keys USING (lookup)
GROUP BY ALL
