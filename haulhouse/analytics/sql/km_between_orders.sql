WITH assigned AS (
    SELECT trip_id, km, first(order_id ORDER BY ordered_at, order_id) AS order_id
    FROM trips JOIN work_orders USING (truck_id) LEFT JOIN routes USING (route_id)
    WHERE ordered_at >= ended_at
    GROUP BY ALL
)
SELECT order_id, truck_id,
       lag(order_id) OVER (PARTITION BY truck_id ORDER BY ordered_at, order_id) AS previous_order_id,
       count(trip_id) AS trip_count, coalesce(sum(km), 0)::BIGINT AS km
FROM work_orders LEFT JOIN assigned USING (order_id)
WHERE truck_id IS NOT NULL
GROUP BY order_id, truck_id, ordered_at
