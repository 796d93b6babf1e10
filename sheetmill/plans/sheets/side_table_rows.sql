-- The rows of the last sheet on each further subject, down to its last row that prints a value.
-- uses: readable_rows
SELECT *, (report_month + 2) // 3 AS this_quarter,
       if(report_month <= 3, report_year - 1, report_year) AS year_before,
       if(report_month <= 3, 4, (report_month - 1) // 3) AS quarter_before,
       row_idx - min(row_idx) FILTER (texts[2] IS NOT NULL) OVER sheet AS row_pos,
       row_idx - 1 - min(row_idx) FILTER (lead_key = 'tongso') OVER sheet AS below_total
FROM readable_rows JOIN (
    SELECT workbook_id, subject, max(sheet_idx) AS sheet_idx
    FROM (
        SELECT workbook_id, sheet_idx, unnest([
            if(lead_key LIKE '%vondautu%' AND lead_key LIKE '%theonganh%', 'sectors', NULL),
            if(lead_key LIKE '%tylethatnghiep%', 'labour', NULL),
            if(lead_key LIKE '%nangsuat%' AND lead_key LIKE '%caytrong%', 'crops', NULL),
            if(lead_key LIKE '%sanluong%' AND lead_key LIKE '%vatnuoi%', 'herds', NULL)
        ]) AS subject
        FROM readable_rows
    )
    WHERE subject IS NOT NULL GROUP BY ALL
) USING (workbook_id, sheet_idx)
WINDOW sheet AS (PARTITION BY workbook_id, subject)
QUALIFY row_idx <= max(row_idx) FILTER (list_count(CASE
    WHEN subject IN ('sectors', 'herds') THEN cells[3:4]
    WHEN subject = 'labour' AND report_year <= 2018 THEN cells[2:4]
    ELSE cells[3:5]
END) > 0) OVER sheet
