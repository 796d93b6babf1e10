-- The rows of crawl_rejects without their message.
-- uses: page_numbers, parsed_listings, follow_links
SELECT archive_id, 'listing' AS stage, page_no AS position, url, 'no_container' AS reason
FROM page_numbers JOIN parsed_listings USING (fetch_id) WHERE titles IS NULL
UNION ALL SELECT archive_id, 'report', seq, article_url, status FROM follow_links WHERE status <> 'ok'
UNION ALL SELECT archive_id, 'download', seq, attachment_url, download FROM follow_links WHERE download <> 'ok'
