-- uses: priced_tasks, counted_downtimes
SELECT year, period, workshop_id, task_id, truck_id, model_id, brand, count(*) AS execution_count,
       sum(labour_cost + material_cost)::DECIMAL(18, 2) AS cost, sum(deviation)::BIGINT AS deviation_sum,
       downtime_days
FROM priced_tasks
LEFT JOIN truck_models USING (model_id)
JOIN (SELECT truck_id, year, period, max(days) AS downtime_days FROM counted_downtimes GROUP BY ALL)
     USING (truck_id, year, period)
GROUP BY ALL
