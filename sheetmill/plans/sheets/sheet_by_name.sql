-- uses: keyword_match
SELECT workbook_id, rule, sheet_idx, sheet_name, count(*) OVER (PARTITION BY workbook_id, rule) AS matches
FROM (
    SELECT DISTINCT workbook_id, sheet_idx, sheet_name,
           unnest([if(is_gdp, 'gdp', NULL), if(is_import, 'import', NULL),
                   if(is_export, 'export', NULL), if(is_investment, 'investment', NULL)]) AS rule
    FROM sheet_rows JOIN keyword_match USING (sheet_name)
)
WHERE rule IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY workbook_id, rule ORDER BY if(rule = 'investment', sheet_idx, -sheet_idx)) = 1
