-- uses: fact_maintenance
SELECT workshop_id,
       (row_number() OVER (PARTITION BY workshop_id ORDER BY sum(quantity) DESC NULLS LAST, material_id) - 1)::INT
           AS rank_offset,
       material_id, sum(quantity)::BIGINT AS total_quantity
FROM fact_maintenance JOIN task_materials USING (task_id)
WHERE material_id IS NOT NULL
GROUP BY workshop_id, material_id
