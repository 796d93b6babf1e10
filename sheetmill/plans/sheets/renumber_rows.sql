-- uses: readable_rows
SELECT workbook_id, archive_id, report_year, report_month, sheet_idx, sheet_name, row_idx, cells,
       row_idx - 1 - min(row_idx) FILTER (lead_key = 'tongso') OVER (PARTITION BY workbook_id, sheet_idx) AS row_pos
FROM readable_rows QUALIFY row_pos >= 0
