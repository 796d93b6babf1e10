-- uses: side_table_rows
SELECT workbook_id, archive_id, report_year, report_month, position AS row_pos, report_year AS year,
       this_quarter AS quarter, texts[col] AS age_group,
       CAST(regexp_extract_all(texts[col], '[0-9]{1,3}')[1] AS INT) AS age_from,
       CAST(regexp_extract_all(texts[col], '[0-9]{1,3}')[2] AS INT) AS age_to,
       unnest(['overall', 'urban', 'rural']) AS area,
       unnest([figures[col + 1], figures[col + 2], figures[col + 3]]) AS unemployment_rate
FROM (
    SELECT *, if(report_year <= 2018, 1, 2) AS col, if(report_year <= 2018, below_total, row_pos) AS position
    FROM side_table_rows WHERE subject = 'labour'
)
WHERE position >= 0 AND texts[col] IS NOT NULL
