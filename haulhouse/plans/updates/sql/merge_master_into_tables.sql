-- uses: first_merge
WITH outcomes AS (FROM first_merge)
SELECT * EXCLUDE (control_total) FROM ({merge_counts})
