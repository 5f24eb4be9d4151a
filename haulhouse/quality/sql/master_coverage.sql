-- uses: load_truck, load_route, load_employee, load_task, accepted_orders
SELECT kind,
       CASE WHEN kind = 'other' THEN 'ignored'
            WHEN trucks = 0 THEN 'no_truck'
            WHEN kind = 'trip' THEN CASE
                WHEN routes = 0 THEN 'no_route'
                WHEN viaje_fecha_fin IS NULL OR try_cast(trunc(viaje_consumo_combustible) AS INT) IS NULL
                  OR recorrido_precio IS NULL OR chofer_nro_legajo IS NOT NULL AND drivers = 0 THEN 'rejected'
                WHEN routes * trucks > 1 THEN 'multiplied'
                ELSE 'loaded' END
            WHEN orders = 0 THEN 'no_order'
            WHEN tasks = 0 THEN 'no_task'
            WHEN mechanics = 0 THEN 'no_mechanic'
            WHEN tarea_fecha_inicio_planificado IS NULL OR tarea_fecha_inicio IS NULL OR tarea_fecha_fin IS NULL
                THEN 'rejected'
            WHEN orders * tasks > 1 THEN 'multiplied'
            ELSE 'loaded' END AS outcome,
       count(*) AS row_count
FROM (
    SELECT *,
           CASE WHEN viaje_fecha_inicio IS NOT NULL THEN 'trip'
                WHEN orden_trabajo_fecha IS NOT NULL THEN 'maintenance' ELSE 'other' END AS kind,
           (SELECT count(*) FROM load_truck WHERE plate = camion_patente) AS trucks,
           (SELECT count(*) FROM load_route
            WHERE origin_city = recorrido_ciudad_origen AND destination_city = recorrido_ciudad_destino) AS routes,
           (SELECT count(*) FROM load_employee WHERE employee_id = chofer_nro_legajo) AS drivers,
           (SELECT count(*) FROM load_employee WHERE employee_id = mecanico_nro_legajo) AS mechanics,
           (SELECT count(*) FROM load_task WHERE name = tarea_descripcion) AS tasks,
           (SELECT count(*) FROM accepted_orders
            WHERE ordered_at = orden_trabajo_fecha AND truck.plate = camion_patente) AS orders
    FROM fleet_master
)
GROUP BY ALL
