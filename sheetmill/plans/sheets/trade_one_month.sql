-- uses: trade_rows
SELECT workbook_id, archive_id, report_year, report_month, flow, row_pos, 'reported' AS vintage,
       report_year AS year, report_month AS month, product, figures[3] AS quantity, figures[4] AS value
FROM trade_rows WHERE NOT is_old
