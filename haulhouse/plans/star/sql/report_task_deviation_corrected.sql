-- uses: counted_tasks
-- The mean is taken in whole millionths, as a floating-point one could tip a half the wrong way.
SELECT workshop, task, tasks AS execution_count,
       (sign(total) * ((abs(total) * 2000000 + tasks) // (2 * tasks)) * 0.000001)::DECIMAL(16, 6) AS avg_deviation
FROM (SELECT workshop, task, sum(deviation)::BIGINT AS total, count(*) AS tasks FROM counted_tasks GROUP BY ALL)
