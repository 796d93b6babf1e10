-- The labelled rows of the import and export tables, in either layout.
-- uses: readable_rows, sheet_by_name
SELECT *, CASE
           WHEN flow = 'export' THEN texts[2]
           WHEN is_old THEN if(row_pos = 29, 'Ô tô-nguyên chiếc', texts[2])
           WHEN key_of(texts[2]) = 'oto' THEN 'Ô tô và linh kiện'
           WHEN contains(texts[2], 'Trong đó: Nguyên chiếc(*)') THEN 'Ô tô nguyên chiếc'
           ELSE texts[2]
       END AS product
FROM (
    SELECT readable_rows.*, rule AS flow, report_year * 100 + report_month < 201809 AS is_old,
           row_idx - 1 - min(row_idx) FILTER (lead_key LIKE '%mathangchuyeu%') OVER (PARTITION BY workbook_id, rule)
               AS row_pos
    FROM readable_rows JOIN sheet_by_name USING (workbook_id, sheet_idx)
    WHERE rule IN ('import', 'export')
)
WHERE row_pos >= 0 AND (flow = 'export' OR row_idx < end_row) AND product IS NOT NULL
