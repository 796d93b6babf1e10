-- uses: trade_rows
SELECT workbook_id, archive_id, report_year, report_month, flow, row_pos, unnest(['reported', 'restated']) AS vintage,
       unnest([report_year, if(report_month = 1, report_year - 1, report_year)]) AS year,
       unnest([report_month, if(report_month = 1, 12, report_month - 1)]) AS month, product,
       unnest([figures[6], figures[3]]) AS quantity, unnest([figures[7], figures[4]]) AS value
FROM trade_rows WHERE is_old
