-- uses: report_workbooks
SELECT * FROM report_workbooks WHERE report_month % 3 = 0
