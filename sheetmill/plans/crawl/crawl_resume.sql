-- uses: page_numbers, listing_titles, crawl_failures, logged_requests
WITH RECURSIVE reached AS (
    SELECT archive_id, 1 AS page_no, base_url FROM report_archives
    UNION ALL
    SELECT archive_id, page_no + 1, base_url FROM reached JOIN (
        SELECT archive_id, page_no FROM listing_titles GROUP BY ALL HAVING NOT bool_or(title LIKE '%2024%')
    ) USING (archive_id, page_no)
)
SELECT archive_id, kind, url, count(fetch_id) AS attempts,
       first(status ORDER BY fetched_at DESC, fetch_id DESC) AS last_status
FROM (
    SELECT archive_id, 'listing' AS kind, if(page_no = 1, base_url, base_url || '?paged=' || page_no) AS url
    FROM reached ANTI JOIN page_numbers USING (archive_id, page_no)
    UNION SELECT archive_id, 'article', url FROM crawl_failures WHERE reason = 'no_article'
    UNION SELECT archive_id, 'download', url FROM crawl_failures WHERE stage = 'download'
)
LEFT JOIN logged_requests USING (archive_id, kind, url)
GROUP BY ALL
