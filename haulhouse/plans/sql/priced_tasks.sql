-- uses: counted_tasks
SELECT *,
       (SELECT coalesce(sum(coalesce(quantity, 1) * material_price), 0)
        FROM task_materials
        WHERE task_id = counted_tasks.task_id AND material_id IS NOT NULL) AS material_cost
FROM counted_tasks
