-- uses: readable_cells
SELECT cell_text, key_of(cell_text) AS text_key,
       lower(regexp_replace(strip_accents(cell_text), '[^A-Za-z]', '', 'g')) AS strict_key,
       count(*) AS cell_count
FROM readable_cells WHERE cell_text IS NOT NULL GROUP BY cell_text
