-- Every occurrence of a staff number, and whether its values could be stored.
SELECT *,
       coalesce(length(first_name) <= 255 AND length(last_name) <= 255 AND length(address) <= 255
                AND length(email) <= 255 AND national_id IS NOT NULL AND phone IS NOT NULL
                AND born_at IS NOT NULL AND hourly_rate IS NOT NULL, false) AS is_valid
FROM (
    SELECT COLUMNS('^chofer_'), 'CHOFER', viaje_fecha_inicio FROM fleet_master
    UNION ALL
    SELECT COLUMNS('^mecanico_'), 'MECANICO', orden_trabajo_fecha FROM fleet_master
) AS people(employee_id, first_name, last_name, national_id, address, phone, email, born_at, hourly_rate,
            employee_type, dated_at)
WHERE employee_id IS NOT NULL
