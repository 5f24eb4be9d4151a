WITH added_earlier(table_name, identity, amount, employee_id, national_id, task_id, task_name) AS (
    SELECT '', [''], 0, 0, 0, 0, '' WHERE false
)
SELECT * FROM ({merge_outcomes})
