-- uses: accepted_trips, load_package_type
SELECT trip, kind, paquete_precio AS unit_price, try_cast(sum(paquete_cantidad) AS INT) AS quantity
FROM fleet_master
JOIN load_package_type AS kind ON name = paquete_descripcion
JOIN accepted_trips AS trip
  ON started_at = viaje_fecha_inicio AND ended_at = viaje_fecha_fin AND fuel_used = viaje_consumo_combustible
 AND route_price = recorrido_precio AND driver_id = chofer_nro_legajo AND truck.plate = camion_patente
 AND route.origin_city = recorrido_ciudad_origen AND route.destination_city = recorrido_ciudad_destino
GROUP BY ALL
