SELECT DISTINCT *
FROM (
    SELECT paquete_descripcion AS name, paquete_peso_max AS max_weight, paquete_alto_max AS max_height,
           paquete_ancho_max AS max_width, paquete_largo_max AS max_length, paquete_precio AS price
    FROM fleet_master
)
WHERE COLUMNS(*) IS NOT NULL AND length(name) <= 255
