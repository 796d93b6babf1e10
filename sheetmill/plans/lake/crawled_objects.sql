-- uses: discover_reports
SELECT r.archive_id, bronze_key AS path, report_year, report_month, title, article_url, content
FROM discover_reports r JOIN downloads d ON d.archive_id = r.archive_id AND d.url = attachment_url
WHERE r.status = 'ok' AND d.status = 200 AND content IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY r.archive_id, bronze_key ORDER BY seq DESC, fetched_at DESC, fetch_id DESC) = 1
