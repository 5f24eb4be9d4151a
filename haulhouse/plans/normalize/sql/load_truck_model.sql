SELECT DISTINCT *
FROM (
    SELECT modelo_camion AS name, modelo_capacidad_tanque AS tank_capacity,
           modelo_capacidad_carga AS load_capacity, modelo_velocidad_max AS max_speed, marca_camion_marca AS brand
    FROM fleet_master
)
WHERE COLUMNS(*) IS NOT NULL AND length(name) <= 255 AND length(brand) <= 255
