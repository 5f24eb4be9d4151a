SELECT recorrido_ciudad_origen AS origin_city, recorrido_ciudad_destino AS destination_city,
       recorrido_precio AS price, recorrido_km AS km
FROM fleet_master
WHERE length(origin_city) <= 255 AND length(destination_city) <= 255 AND price IS NOT NULL AND km IS NOT NULL
GROUP BY ALL
