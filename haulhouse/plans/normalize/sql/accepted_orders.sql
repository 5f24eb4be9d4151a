-- uses: load_workshop, load_truck
SELECT row_number() OVER () AS order_id, *
FROM (
    SELECT orden_trabajo_fecha AS ordered_at, orden_trabajo_estado AS status, truck, workshop
    FROM fleet_master
    JOIN load_workshop AS workshop ON email = taller_mail AND address = taller_direccion
    JOIN load_truck AS truck ON plate = camion_patente
    WHERE ordered_at IS NOT NULL AND length(status) <= 255
    GROUP BY ALL
)
