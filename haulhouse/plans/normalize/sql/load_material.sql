-- uses: cleaned_materials
SELECT * FROM cleaned_materials WHERE length(code) <= 100 AND length(name) <= 255 AND price IS NOT NULL
