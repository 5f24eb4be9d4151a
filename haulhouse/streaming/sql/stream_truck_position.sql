SELECT truck_id, trip_id AS last_trip_id, ended_at AS last_ended_at, destination_city AS city,
       count(*) OVER truck AS trip_count, (sum(km) OVER truck)::BIGINT AS total_km
FROM trips JOIN routes USING (route_id)
WHERE truck_id IS NOT NULL
WINDOW truck AS (PARTITION BY truck_id)
QUALIFY row_number() OVER (PARTITION BY truck_id ORDER BY ended_at DESC, trip_id DESC) = 1
