-- uses: readable_rows, sheet_by_content, investment_by_title
SELECT workbook_id, vintage, extracted_total, null_values, figures[if(vintage = 'reported', 4, 3)] AS printed_total,
       extracted_total - printed_total AS difference,
       CASE WHEN difference IS NULL THEN 'unknown' WHEN abs(difference) <= 0.5 THEN 'ok' ELSE 'mismatch' END AS status
FROM (
    SELECT workbook_id, vintage, sum(value) AS extracted_total, count(*) - count(value) AS null_values
    FROM investment_by_title GROUP BY ALL
)
LEFT JOIN (
    SELECT workbook_id, figures FROM readable_rows JOIN sheet_by_content USING (workbook_id, sheet_idx)
    WHERE rule = 'investment' AND lead_key = 'tongso'
    QUALIFY row_number() OVER (PARTITION BY workbook_id ORDER BY row_idx) = 1
) USING (workbook_id)
