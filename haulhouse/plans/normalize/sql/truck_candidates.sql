-- uses: load_truck_model
SELECT camion_patente AS plate, camion_nro_chasis AS chassis_no, camion_nro_motor AS engine_no,
       camion_fecha_alta AS registered_at, name AS model_name, tank_capacity, load_capacity, max_speed, brand
FROM fleet_master
JOIN load_truck_model
  ON name = modelo_camion AND tank_capacity = modelo_capacidad_tanque
 AND load_capacity = modelo_capacidad_carga AND max_speed = modelo_velocidad_max
GROUP BY ALL
