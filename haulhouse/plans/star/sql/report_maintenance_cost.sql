-- uses: fact_maintenance
SELECT plate, period, name AS workshop, sum(cost) AS cost
FROM fact_maintenance JOIN trucks USING (truck_id) JOIN workshops USING (workshop_id)
GROUP BY ALL
