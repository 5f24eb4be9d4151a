-- uses: fact_trip, fact_maintenance, fact_trip_corrected, fact_maintenance_corrected
SELECT year, period, account, coalesce(sum(amount) FILTER (is_booked), 0) AS booked,
       coalesce(sum(amount) FILTER (NOT is_booked), 0) AS corrected,
       booked - corrected AS overstated_by
FROM (
    SELECT *, true AS is_booked FROM fact_trip
    UNION ALL BY NAME SELECT *, cost AS maintenance_cost, true AS is_booked FROM fact_maintenance
    UNION ALL BY NAME SELECT *, false AS is_booked FROM fact_trip_corrected
    UNION ALL BY NAME SELECT *, cost AS maintenance_cost, false AS is_booked FROM fact_maintenance_corrected
) UNPIVOT INCLUDE NULLS (amount FOR account IN (revenue, driver_cost, fuel_cost, maintenance_cost))
GROUP BY year, period, account
