-- uses: report_workbooks
SELECT *, if(report_year * 100 + report_month >= 201809, 'trade_one_month', 'trade_two_month') AS layout
FROM report_workbooks
