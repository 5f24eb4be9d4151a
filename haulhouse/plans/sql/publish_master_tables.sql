-- uses: normalize_master
SELECT if(load_name IN ('driver', 'mechanic'), 'employee', load_name) AS table_name,
       sum(row_count)::BIGINT AS row_count, sum(row_count)::BIGINT AS audited_rows, 0::BIGINT AS orphan_rows,
       max(CASE load_name WHEN 'trip' THEN (SELECT coalesce(sum(route_price), 0) FROM load_trip)
                          WHEN 'trip_package' THEN (SELECT coalesce(sum(quantity::DECIMAL(20) * unit_price), 0)
                                                    FROM load_trip_package) END) AS control_total
FROM normalize_master
GROUP BY table_name
UNION ALL
SELECT 'load_audit', count(*), NULL, 0, NULL FROM normalize_master
