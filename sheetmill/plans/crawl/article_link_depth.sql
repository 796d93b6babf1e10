-- uses: listing_links, page_anchors, last_attachment
WITH RECURSIVE reached (archive_id, url, depth) USING KEY (archive_id, url) AS (
    SELECT DISTINCT archive_id, href, 0 FROM listing_links
    UNION ALL
    SELECT DISTINCT r.archive_id, href, r.depth + 1
    FROM reached r JOIN page_anchors a ON a.archive_id = r.archive_id AND a.url = r.url
    WHERE NOT EXISTS (SELECT 1 FROM recurring.reached s WHERE s.archive_id = r.archive_id AND s.url = href)
)
SELECT archive_id, url, depth, attachment_url IS NOT NULL AS has_workbook
FROM last_attachment LEFT JOIN reached USING (archive_id, url)
