SELECT truck_id, min(ordered_at) AS first_ordered_at, max(ordered_at) AS last_ordered_at, count(*) AS order_count,
       count(DISTINCT workshop_id) AS workshops
FROM (
    SELECT *, count(*) FILTER (ordered_at > previous + INTERVAL 336 HOUR)
                  OVER (PARTITION BY truck_id ORDER BY ordered_at) AS spell
    FROM (SELECT *, lag(ordered_at) OVER (PARTITION BY truck_id ORDER BY ordered_at) AS previous FROM work_orders)
)
WHERE truck_id IS NOT NULL
GROUP BY truck_id, spell
