SELECT taller_nombre AS name, taller_direccion AS address, taller_ciudad AS city, taller_mail AS email,
       taller_telefono AS phone
FROM fleet_master
WHERE length(name) <= 255 AND length(address) <= 255 AND length(city) <= 255 AND length(email) <= 255
  AND phone IS NOT NULL
GROUP BY ALL
