-- uses: trade_one_month, trade_two_month
SELECT workbook_id, archive_id, report_year, report_month, layout, flow, row_pos, vintage, year, month, product,
       quantity, value
FROM (
    SELECT *, 'trade_one_month' AS layout FROM trade_one_month
    UNION ALL SELECT *, 'trade_two_month' FROM trade_two_month
)
