SELECT row_number() OVER (ORDER BY started_at, ended_at NULLS FIRST, driver_id NULLS FIRST, plate NULLS FIRST)
           AS trip_id,
       *
FROM (
    SELECT DISTINCT viaje_fecha_inicio AS started_at, viaje_fecha_fin AS ended_at, chofer_nro_legajo AS driver_id,
           camion_patente AS plate
    FROM fleet_master
    WHERE started_at IS NOT NULL
)
