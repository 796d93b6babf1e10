-- uses: side_table_rows
SELECT workbook_id, archive_id, report_year, report_month, row_pos, 'reported' AS vintage, report_year AS year,
       this_quarter AS quarter, 'crops' AS branch, texts[2] AS product, unnest(['area', 'yield', 'output']) AS measure,
       unnest([figures[3], figures[4], figures[5]]) AS value
FROM side_table_rows WHERE subject = 'crops' AND texts[2] IS NOT NULL
UNION ALL
SELECT workbook_id, archive_id, report_year, report_month, row_pos, unnest(['reported', 'restated']),
       unnest([report_year, year_before]), unnest([this_quarter, quarter_before]),
       if(regexp_matches(lower(strip_accents(texts[2])), '\b(go|cui|tre|nua|may|rung)\b'), 'forestry', 'livestock'),
       texts[2], 'output', unnest([figures[4], figures[3]])
FROM side_table_rows WHERE subject = 'herds' AND texts[2] IS NOT NULL
