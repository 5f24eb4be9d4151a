-- uses: counted_tasks
SELECT order_id, truck_id, plate, year, period, (max(ended_at)::DATE - min(started_at)::DATE)::INT AS days
FROM counted_tasks
GROUP BY ALL
