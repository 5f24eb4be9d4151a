SELECT material_cod AS code,
       if(contains('0123456789+-.,$', material_descripcion[-1]), material_descripcion[:-2], material_descripcion)
           AS name,
       material_precio AS price
FROM fleet_master
GROUP BY ALL
