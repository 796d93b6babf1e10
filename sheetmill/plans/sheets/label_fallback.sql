-- uses: annual_gdp_rows
SELECT DISTINCT workbook_id, sheet_idx, row_idx, sector AS label, texts[2] IS NULL AS from_fallback FROM annual_gdp_rows
