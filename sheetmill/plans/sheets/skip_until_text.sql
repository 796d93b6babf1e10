-- uses: readable_rows
SELECT workbook_id, archive_id, report_year, report_month, sheet_idx, sheet_name, row_idx, cells FROM readable_rows
QUALIFY count(texts[2]) OVER (PARTITION BY workbook_id, sheet_idx ORDER BY row_idx) > 0
