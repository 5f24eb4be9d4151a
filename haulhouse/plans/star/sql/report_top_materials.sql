-- uses: nth_material
SELECT workshop_id, name AS workshop, ids[1] AS material_1, ids[2] AS material_2, ids[3] AS material_3,
       ids[4] AS material_4, ids[5] AS material_5, ids[6] AS material_6, ids[7] AS material_7,
       ids[8] AS material_8, ids[9] AS material_9, ids[10] AS material_10
FROM (SELECT workshop_id, list(material_id ORDER BY rank_offset) AS ids FROM nth_material GROUP BY ALL)
JOIN workshops USING (workshop_id)
