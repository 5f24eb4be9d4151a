-- uses: fact_maintenance
SELECT plate, period, max(downtime_days) AS max_downtime_days
FROM fact_maintenance JOIN trucks USING (truck_id)
GROUP BY ALL
