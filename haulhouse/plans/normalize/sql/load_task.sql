-- uses: task_candidates
SELECT *
FROM task_candidates
WHERE length(name) <= 255 AND estimated_days IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY task_id) = 1
