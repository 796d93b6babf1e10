-- uses: readable_rows, header_probe
SELECT workbook_id, archive_id, report_year, report_month,
       row_idx - min(row_idx) OVER (PARTITION BY workbook_id) AS row_pos, unnest(['reported', 'restated']) AS vintage,
       unnest([report_year, if(report_month = 3, report_year - 1, report_year)]) AS year,
       unnest([report_month // 3, if(report_month = 3, 4, report_month // 3 - 1)]) AS quarter,
       texts[2] AS investment_type, unnest([figures[4], figures[3]]) AS value
FROM readable_rows JOIN header_probe USING (workbook_id, sheet_idx)
WHERE row_idx >= header_row AND report_month % 3 = 0 AND texts[2] IS NOT NULL
