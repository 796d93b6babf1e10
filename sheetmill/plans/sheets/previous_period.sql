-- uses: report_workbooks
SELECT * EXCLUDE (earlier), CAST(year(earlier) AS INT) AS year, CAST(quarter(earlier) AS INT) AS quarter,
       CAST(month(earlier) AS INT) AS month
FROM (
    SELECT *, make_date(report_year, report_month, 1) - to_months(months_back) AS earlier
    FROM (SELECT *, unnest([1, 3, 12]) AS months_back FROM report_workbooks)
)
