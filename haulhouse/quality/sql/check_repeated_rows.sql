SELECT CASE WHEN viaje_fecha_inicio IS NOT NULL THEN 'trip'
            WHEN orden_trabajo_fecha IS NOT NULL THEN 'maintenance'
            ELSE 'other' END AS kind,
       count(*) AS row_count, count(*) FILTER (copy > 1) AS surplus_rows, max(copy) AS max_copies,
       coalesce(sum(paquete_cantidad * paquete_precio) FILTER (copy > 1), 0) AS surplus_revenue
FROM (SELECT *, row_number() OVER (PARTITION BY fleet_master) AS copy FROM fleet_master)
GROUP BY ALL
