-- The usual loads on a trimmed export. A material name is cleaned first, and then given a digit for the load to strip.
WITH padded AS (FROM fleet_master),
fleet_master AS (
    SELECT * REPLACE (
        rtrim(camion_patente, ' ') AS camion_patente, rtrim(camion_nro_chasis, ' ') AS camion_nro_chasis,
        rtrim(camion_nro_motor, ' ') AS camion_nro_motor, rtrim(marca_camion_marca, ' ') AS marca_camion_marca,
        rtrim(modelo_camion, ' ') AS modelo_camion, rtrim(recorrido_ciudad_origen, ' ') AS recorrido_ciudad_origen,
        rtrim(recorrido_ciudad_destino, ' ') AS recorrido_ciudad_destino,
        rtrim(paquete_descripcion, ' ') AS paquete_descripcion,
        rtrim(chofer_nombre, ' ') AS chofer_nombre, rtrim(chofer_apellido, ' ') AS chofer_apellido,
        rtrim(chofer_direccion, ' ') AS chofer_direccion, rtrim(chofer_mail, ' ') AS chofer_mail,
        rtrim(taller_nombre, ' ') AS taller_nombre, rtrim(taller_direccion, ' ') AS taller_direccion,
        rtrim(taller_ciudad, ' ') AS taller_ciudad, rtrim(taller_mail, ' ') AS taller_mail,
        rtrim(orden_trabajo_estado, ' ') AS orden_trabajo_estado,
        rtrim(tarea_descripcion, ' ') AS tarea_descripcion, rtrim(tipo_tarea, ' ') AS tipo_tarea,
        rtrim(mecanico_nombre, ' ') AS mecanico_nombre, rtrim(mecanico_apellido, ' ') AS mecanico_apellido,
        rtrim(mecanico_direccion, ' ') AS mecanico_direccion, rtrim(mecanico_mail, ' ') AS mecanico_mail,
        rtrim(material_cod, ' ') AS material_cod,
        rtrim(regexp_replace(material_descripcion, '[0-9+.,$-]\z', ''), ' ') || '0' AS material_descripcion
    )
    FROM padded
)
SELECT * FROM ({normalize_master})
