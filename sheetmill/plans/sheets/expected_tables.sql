-- Each series that a workbook should give, with the sheet picked for it, if any.
-- uses: trade_layout_route, gdp_layout_route, sheet_by_name, sheet_by_content
SELECT * FROM (
    SELECT *, unnest(['import', 'export']) AS item, unnest(['import', 'export']) AS series,
           unnest(['import', 'export']) AS rule
    FROM trade_layout_route
    UNION ALL
    SELECT *, 'gdp', unnest(['current', 'constant']),
           unnest(if(layout = 'gdp_single_sheet', ['gdp', 'gdp'], ['gdp_current', 'gdp_constant']))
    FROM gdp_layout_route
    UNION ALL
    SELECT * REPLACE ('investment_by_title' AS layout), 'investment', 'investment', 'investment' FROM gdp_layout_route
)
LEFT JOIN (
    SELECT workbook_id, rule, sheet_idx FROM sheet_by_name WHERE rule <> 'investment'
    UNION ALL SELECT workbook_id, rule, sheet_idx FROM sheet_by_content
) USING (workbook_id, rule)
