-- uses: task_dates
SELECT workshop_id, work_date, count(*) AS active_tasks,
       count(*) FILTER (work_date = ended_at::DATE) AS finished_tasks,
       count(DISTINCT truck_id) AS trucks, count(DISTINCT mechanic_id) AS mechanics
FROM task_dates
WHERE workshop_id IS NOT NULL
GROUP BY ALL
