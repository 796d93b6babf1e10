SELECT DISTINCT workbook_id, archive_id, report_year, report_month FROM sheet_rows
