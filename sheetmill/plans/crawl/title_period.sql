-- uses: report_title_filter, title_year, title_month
SELECT * FROM report_title_filter NATURAL JOIN title_year NATURAL JOIN title_month
