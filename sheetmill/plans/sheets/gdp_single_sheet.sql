-- uses: readable_rows, sheet_by_name
SELECT workbook_id, archive_id, report_year, report_month, unnest(['current', 'constant']) AS price_basis,
       row_idx - min(row_idx) OVER (PARTITION BY workbook_id) AS row_pos, 'reported' AS vintage,
       report_year AS year, report_month // 3 AS quarter, texts[2] AS sector, unnest([figures[3], figures[6]]) AS value
FROM readable_rows JOIN sheet_by_name USING (workbook_id, sheet_idx)
WHERE rule = 'gdp' AND texts[2] IS NOT NULL AND (report_month = 3 OR report_month IN (6, 9) AND report_year <= 2018)
