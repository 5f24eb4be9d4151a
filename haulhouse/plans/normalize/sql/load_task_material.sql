-- uses: task_material_candidates, load_task
SELECT *, NULL::INT AS quantity FROM task_material_candidates SEMI JOIN load_task USING (task_id)
