WITH winners AS (
    SELECT * EXCLUDE (dated_at)
    FROM (
        SELECT coalesce(viaje_fecha_inicio, orden_trabajo_fecha) AS dated_at, camion_patente AS plate,
               camion_nro_chasis AS chassis_no, camion_nro_motor AS engine_no, camion_fecha_alta AS registered_at,
               (SELECT min(model_id) FROM truck_models
                WHERE name = modelo_camion AND tank_capacity = modelo_capacidad_tanque
                  AND load_capacity = modelo_capacidad_carga AND max_speed = modelo_velocidad_max) AS model_id
        FROM fleet_master
    ) AS version
    WHERE dated_at IS NOT NULL AND registered_at IS NOT NULL
      AND length(plate) <= 255 AND length(chassis_no) <= 255 AND length(engine_no) <= 255
    QUALIFY row_number() OVER (
        PARTITION BY plate
        ORDER BY dated_at DESC, chassis_no DESC, engine_no DESC, registered_at DESC, model_id DESC NULLS LAST) = 1
)
SELECT truck_id AS old_truck_id, winners.*,
       CASE WHEN truck_id IS NULL THEN 'inserted'
            WHEN winners.chassis_no = trucks.chassis_no AND winners.engine_no = trucks.engine_no
             AND winners.registered_at = trucks.registered_at
             AND winners.model_id IS NOT DISTINCT FROM trucks.model_id THEN 'unchanged'
            ELSE 'updated' END AS action
FROM winners LEFT JOIN trucks USING (plate)
UNION ALL
SELECT truck_id, plate, chassis_no, engine_no, registered_at, model_id, 'unchanged'
FROM trucks ANTI JOIN winners USING (plate)
