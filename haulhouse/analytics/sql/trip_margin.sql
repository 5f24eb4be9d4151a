-- uses: trip_amounts
SELECT trip_id, package_revenue, revenue, paid_hours, driver_cost::DECIMAL(38, 2) AS driver_cost, fuel_cost,
       revenue - driver_cost - fuel_cost AS margin
FROM trip_amounts
