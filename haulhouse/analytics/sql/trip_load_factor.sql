SELECT *, if(capacity_kg > 0, payload_kg::DOUBLE / capacity_kg, NULL) AS load_factor,
       if(capacity_kg > 0, payload_kg > capacity_kg, NULL) AS overloaded
FROM (
    SELECT camion_patente AS plate, viaje_fecha_inicio AS started_at, chofer_nro_legajo AS driver_id,
           coalesce(sum(paquete_cantidad * paquete_peso_max), 0) AS payload_kg,
           max(modelo_capacidad_carga) AS capacity_kg
    FROM fleet_master
    WHERE plate IS NOT NULL AND started_at IS NOT NULL AND driver_id IS NOT NULL
    GROUP BY ALL
)
