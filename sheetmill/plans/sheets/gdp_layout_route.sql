-- uses: quarter_end_filter
SELECT *, CASE
           WHEN report_year >= 2019 AND report_month > 3 THEN 'gdp_two_sheet'
           WHEN report_month = 12 THEN 'gdp_annual'
           ELSE 'gdp_single_sheet'
       END AS layout
FROM quarter_end_filter
