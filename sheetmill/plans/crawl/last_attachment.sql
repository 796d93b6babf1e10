-- uses: fetched_articles, attachment_filter
SELECT archive_id, url, fetch_id, count(href) AS workbook_links, arg_max(href, pos) AS attachment_url
FROM fetched_articles LEFT JOIN attachment_filter USING (archive_id, url) GROUP BY ALL
