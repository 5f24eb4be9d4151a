-- uses: nth_material
SELECT workshop_id, rank_offset, material_id
FROM (
    SELECT workshop_id, unnest(range((SELECT count(DISTINCT material_id) + 1 FROM task_materials)))::INT AS rank_offset
    FROM workshops
)
LEFT JOIN nth_material USING (workshop_id, rank_offset)
