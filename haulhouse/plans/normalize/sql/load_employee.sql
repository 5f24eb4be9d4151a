-- uses: staff_rows
SELECT *
FROM (SELECT DISTINCT * EXCLUDE (dated_at, is_valid) FROM staff_rows WHERE is_valid)
QUALIFY count(*) OVER (PARTITION BY employee_id) = 1
