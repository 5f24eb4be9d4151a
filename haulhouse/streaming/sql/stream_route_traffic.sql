SELECT route_id, window_start, count(*) AS trip_count, sum(route_price) AS route_charges,
       sum(fuel_used)::BIGINT AS fuel_used
FROM (SELECT *, started_at::DATE - unnest(range(7))::INT AS window_start FROM trips)
WHERE route_id IS NOT NULL
GROUP BY ALL
