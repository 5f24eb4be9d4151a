-- uses: first_merge
SELECT 'fleet_master' AS export_name, * FROM (WITH outcomes AS (FROM first_merge) FROM ({merge_counts}))
UNION ALL
SELECT 'fleet_followup', *
FROM (
    WITH fleet_master AS (FROM fleet_followup),
         added_earlier AS (FROM first_merge WHERE outcome = 'added'),
         outcomes AS ({merge_outcomes})
    FROM ({merge_counts})
)
