-- uses: gdp_single_sheet, gdp_two_sheet, gdp_annual
SELECT workbook_id, archive_id, report_year, report_month, layout, price_basis, row_pos, vintage, year, quarter,
       sector, value, unit
FROM (
    SELECT *, 'gdp_single_sheet' AS layout FROM gdp_single_sheet
    UNION ALL BY NAME SELECT *, 'gdp_two_sheet' AS layout FROM gdp_two_sheet
    UNION ALL BY NAME SELECT *, 'gdp_annual' AS layout FROM gdp_annual
)
