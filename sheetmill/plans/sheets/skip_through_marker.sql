-- uses: readable_rows
SELECT workbook_id, archive_id, report_year, report_month, sheet_idx, sheet_name, row_idx, cells FROM readable_rows
QUALIFY row_idx > min(row_idx) FILTER (lead_key LIKE '%mathangchuyeu%') OVER (PARTITION BY workbook_id, sheet_idx)
