-- uses: readable_rows
SELECT workbook_id, sheet_idx, arg_max(texts[8], row_idx) FILTER (texts[8] IS NOT NULL) AS last_text
FROM readable_rows GROUP BY ALL
