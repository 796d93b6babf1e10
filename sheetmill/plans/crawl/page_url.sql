-- uses: page_numbers
SELECT archive_id, page_no, url, base_url || '?paged=' || (page_no + 1) AS next_url
FROM page_numbers JOIN report_archives USING (archive_id)
