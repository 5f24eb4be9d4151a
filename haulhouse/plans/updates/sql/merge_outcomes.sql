-- uses: exported_identities
-- The rows that are 'stored' before a merge, `added_earlier` among them, and each identity as 'known' or 'added'.
WITH stored_staff AS (
    SELECT employee_id, national_id FROM employees
    UNION ALL SELECT employee_id, national_id FROM added_earlier WHERE table_name = 'employees'
), stored_tasks AS (
    SELECT task_id, name AS task_name FROM repair_tasks
    UNION ALL SELECT task_id, task_name FROM added_earlier WHERE table_name = 'repair_tasks'
), sent AS MATERIALIZED (
    SELECT DISTINCT ON (table_name, identity) *
    FROM exported_identities AS sent
    WHERE NOT EXISTS (FROM stored_staff WHERE employee_id = sent.employee_id AND national_id <> sent.national_id)
      AND NOT EXISTS (FROM stored_tasks WHERE task_id = sent.task_id AND task_name <> sent.task_name)
), merged_staff AS (
    SELECT employee_id FROM stored_staff UNION SELECT employee_id FROM sent WHERE table_name = 'employees'
), merged_tasks AS (
    FROM stored_tasks UNION SELECT task_id, task_name FROM sent WHERE table_name = 'repair_tasks'
), held AS MATERIALIZED (
    FROM ({given_identities}) UNION ALL SELECT table_name, identity, amount FROM added_earlier
)
SELECT *, 'stored' AS outcome FROM held
UNION ALL BY NAME
SELECT *, if(EXISTS (FROM held WHERE table_name = sent.table_name AND identity IS NOT DISTINCT FROM sent.identity),
             'known', 'added') AS outcome
FROM sent
