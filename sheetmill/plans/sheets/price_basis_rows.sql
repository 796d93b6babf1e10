-- The rows of both GDP sheets, for the workbooks that have both.
-- uses: readable_rows, sheet_by_content
SELECT * FROM readable_rows JOIN (
    SELECT workbook_id, sheet_idx, replace(rule, 'gdp_', '') AS price_basis
    FROM sheet_by_content WHERE rule <> 'investment'
    QUALIFY count(*) OVER (PARTITION BY workbook_id) = 2
) USING (workbook_id, sheet_idx)
