-- The reports of both ways of dating them, each followed to its attachment.
-- uses: month_countdown, zip_titles_links, concat_pages, title_period, listing_links, last_attachment
SELECT months, archive_id, seq, title, url AS article_url, attachment_url, report_year, report_month, CASE
           WHEN url IS NULL THEN 'no_link'
           WHEN report_year + report_month IS NULL THEN 'no_period'
           WHEN fetch_id IS NULL THEN 'no_article'
           WHEN attachment_url IS NULL THEN 'no_attachment'
           ELSE 'ok'
       END AS status,
       CASE WHEN status = 'ok' THEN
           concat_ws('/', 'economic_report_excel_files', report_year, report_month, split_part(attachment_url, '/', -1))
       END AS bronze_key
FROM (
    SELECT 'countdown' AS months, archive_id, seq, title, link AS url, report_year, report_month
    FROM month_countdown NATURAL JOIN zip_titles_links
    UNION ALL
    SELECT 'title', archive_id, seq, title, href, title_year, title_month
    FROM concat_pages NATURAL JOIN title_period LEFT JOIN (
        SELECT archive_id, href, row_number() OVER (PARTITION BY archive_id ORDER BY page_no, pos) - 1 AS seq
        FROM listing_links
    ) USING (archive_id, seq)
)
LEFT JOIN last_attachment USING (archive_id, url)
