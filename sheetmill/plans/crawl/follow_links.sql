-- uses: discover_reports
SELECT r.archive_id, seq, article_url, attachment_url, r.status, CASE
           WHEN r.status <> 'ok' THEN NULL
           WHEN count(content) FILTER (d.status = 200) > 0 THEN 'ok'
           WHEN count(fetch_id) > 0 THEN 'fetch_failed'
           ELSE 'not_fetched'
       END AS download
FROM discover_reports r LEFT JOIN downloads d ON d.archive_id = r.archive_id AND d.url = attachment_url
GROUP BY r.archive_id, seq, article_url, attachment_url, r.status
