-- uses: staff_rows
WITH winners AS (
    SELECT * EXCLUDE (dated_at, is_valid)
    FROM staff_rows AS version
    WHERE is_valid AND dated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY dated_at DESC, version DESC) = 1
)
SELECT winners.*,
       CASE WHEN employees.employee_id IS NULL THEN 'inserted'
            WHEN winners IS DISTINCT FROM employees THEN 'updated'
            ELSE 'unchanged' END AS action
FROM winners LEFT JOIN employees USING (employee_id)
UNION ALL
SELECT *, 'unchanged' FROM employees ANTI JOIN winners USING (employee_id)
