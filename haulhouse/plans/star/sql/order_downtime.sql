-- uses: dated_tasks
SELECT order_id, year, period, truck_id, model_id, brand,
       (max(ended_at)::DATE - min(started_at)::DATE)::INT AS downtime_days
FROM dated_tasks
GROUP BY ALL
