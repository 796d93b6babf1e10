-- uses: side_table_rows
SELECT workbook_id, archive_id, report_year, report_month, row_pos, unnest(['reported', 'restated']) AS vintage,
       unnest([report_year, year_before]) AS year, unnest([this_quarter, quarter_before]) AS quarter,
       texts[2] AS sector, unnest([figures[4], figures[3]]) AS value
FROM side_table_rows WHERE subject = 'sectors' AND texts[2] IS NOT NULL
