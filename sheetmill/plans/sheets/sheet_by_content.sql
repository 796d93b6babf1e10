-- uses: readable_rows
SELECT workbook_id, rule, sheet_idx, sheet_name, min(row_idx) AS title_row,
       count(*) OVER (PARTITION BY workbook_id, rule) AS matches
FROM (
    SELECT workbook_id, sheet_idx, sheet_name, row_idx, unnest([
        CASE WHEN lead_key LIKE '%tongsanphamtrongnuoctheogiahienhanh%' THEN 'gdp_current' END,
        CASE WHEN lead_key LIKE '%tongsanphamtrongnuoctheogiasosanh%' THEN 'gdp_constant' END,
        CASE WHEN lead_key LIKE '%vondautu%' AND lead_key LIKE '%thuchientoanxahoi%' AND lead_key LIKE '%giahienhanh%'
             THEN 'investment' END
    ]) AS rule
    FROM readable_rows
)
WHERE rule IS NOT NULL
GROUP BY workbook_id, rule, sheet_idx, sheet_name
QUALIFY row_number() OVER (PARTITION BY workbook_id, rule ORDER BY if(rule = 'investment', -sheet_idx, sheet_idx)) = 1
