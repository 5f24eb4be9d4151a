SELECT trip_id, truck_id, count(*) AS overlapping_tasks
FROM trips JOIN work_orders USING (truck_id) JOIN order_tasks AS tasks USING (order_id)
WHERE trips.started_at < trips.ended_at AND tasks.started_at < tasks.ended_at
  AND trips.started_at < tasks.ended_at AND tasks.started_at < trips.ended_at
GROUP BY ALL
