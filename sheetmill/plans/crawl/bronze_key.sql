-- uses: discover_reports
SELECT archive_id, bronze_key, report_year, report_month, count(*) AS reports
FROM discover_reports WHERE bronze_key IS NOT NULL GROUP BY ALL
