-- uses: load_trip_package
SELECT plate, package_type, source_quantity, coalesce(sum(quantity), 0)::BIGINT AS loaded_quantity,
       loaded_quantity - source_quantity AS difference
FROM (
    SELECT camion_patente AS plate, paquete_descripcion AS package_type,
           coalesce(sum(paquete_cantidad), 0)::BIGINT AS source_quantity
    FROM fleet_master
    WHERE plate IS NOT NULL AND package_type IS NOT NULL
    GROUP BY ALL
)
LEFT JOIN load_trip_package USING (plate, package_type)
GROUP BY plate, package_type, source_quantity
