-- uses: readable_rows, sheet_by_name
SELECT s.workbook_id, s.sheet_idx, header_row, r.texts[3] AS heading,
       CASE WHEN header_row IS NOT NULL THEN coalesce(key_of(r.texts[3]) LIKE '%quy%', false) END AS is_quarter
FROM (
    SELECT workbook_id, sheet_idx, min(row_idx) FILTER (texts[4] IS NOT NULL) AS header_row
    FROM readable_rows JOIN sheet_by_name USING (workbook_id, sheet_idx)
    WHERE rule = 'investment' GROUP BY ALL
) s
LEFT JOIN readable_rows r ON r.workbook_id = s.workbook_id AND r.sheet_idx = s.sheet_idx AND r.row_idx = header_row + 1
