-- uses: fact_maintenance
SELECT model_id, name AS model, ids[1] AS task_1, ids[2] AS task_2, ids[3] AS task_3, ids[4] AS task_4,
       ids[5] AS task_5
FROM (
    SELECT model_id, list(task_id ORDER BY cells DESC, task_id) AS ids
    FROM (SELECT model_id, task_id, count(*) AS cells FROM fact_maintenance GROUP BY ALL)
    GROUP BY ALL
)
JOIN truck_models USING (model_id)
