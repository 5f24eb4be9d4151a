-- uses: execution_candidates
SELECT * EXCLUDE (work_order), work_order.ordered_at, work_order.truck.plate,
       work_order.workshop.email AS workshop_email
FROM execution_candidates
WHERE COLUMNS('_at$') IS NOT NULL
