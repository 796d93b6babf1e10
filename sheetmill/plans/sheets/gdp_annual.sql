-- uses: annual_gdp_rows
SELECT workbook_id, archive_id, report_year, report_month, price_basis, row_pos,
       unnest(['reported', 'restated']) AS vintage, unnest([report_year, report_year - 1]) AS year, sector,
       unnest([figures[4], figures[3]]) AS value
FROM annual_gdp_rows
