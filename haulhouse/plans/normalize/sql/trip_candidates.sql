-- uses: load_route, load_truck
-- A parent's whole row stands in for its id.
SELECT viaje_fecha_inicio AS started_at, viaje_fecha_fin AS ended_at, viaje_consumo_combustible AS fuel,
       recorrido_precio AS route_price, chofer_nro_legajo AS driver_id, route, truck
FROM fleet_master
JOIN load_route AS route ON origin_city = recorrido_ciudad_origen AND destination_city = recorrido_ciudad_destino
JOIN load_truck AS truck ON plate = camion_patente
WHERE started_at IS NOT NULL
GROUP BY ALL
