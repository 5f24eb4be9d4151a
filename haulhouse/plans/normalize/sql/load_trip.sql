-- uses: accepted_trips
SELECT started_at, ended_at, fuel_used, route_price, driver_id, route.origin_city, route.destination_city,
       route.price AS list_price, route.km, truck.plate, truck.engine_no, truck.brand
FROM accepted_trips
