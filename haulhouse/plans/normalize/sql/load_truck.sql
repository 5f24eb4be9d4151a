-- uses: truck_candidates
SELECT *
FROM truck_candidates
WHERE length(plate) <= 255 AND length(chassis_no) <= 255 AND length(engine_no) <= 255
  AND registered_at IS NOT NULL
