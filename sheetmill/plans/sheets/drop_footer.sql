-- uses: readable_rows
SELECT workbook_id, archive_id, report_year, report_month, sheet_idx, sheet_name, row_idx, cells FROM readable_rows
WHERE row_idx < end_row
