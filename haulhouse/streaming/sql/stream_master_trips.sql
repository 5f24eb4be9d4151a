SELECT camion_patente AS plate, viaje_fecha_inicio AS started_at, chofer_nro_legajo AS driver_id,
       max(viaje_fecha_fin) AS ended_at, count(*) AS source_rows,
       coalesce(sum(paquete_cantidad), 0)::BIGINT AS quantity,
       coalesce(sum(paquete_cantidad * paquete_precio), 0) AS package_revenue
FROM fleet_master
WHERE plate IS NOT NULL AND started_at IS NOT NULL AND driver_id IS NOT NULL
GROUP BY ALL
