-- uses: fact_maintenance
-- The mean is taken in whole millionths, as a floating-point one could tip a half the wrong way.
SELECT workshop, task,
       (sign(total) * ((abs(total) * 2000000 + cells) // (2 * cells)) * 0.000001)::DECIMAL(16, 6) AS avg_deviation
FROM (
    SELECT workshops.name AS workshop, repair_tasks.name AS task, sum(avg_deviation)::BIGINT AS total,
           count(*) AS cells
    FROM fact_maintenance JOIN workshops USING (workshop_id) JOIN repair_tasks USING (task_id)
    GROUP BY ALL
)
