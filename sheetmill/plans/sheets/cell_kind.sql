-- uses: readable_rows
SELECT workbook_id, sheet_idx, row_idx, cells[2].kind AS kind, texts[2] IS NOT NULL AS is_text,
       cells[2] IS NULL AS is_blank
FROM readable_rows
