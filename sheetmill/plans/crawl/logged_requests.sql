-- Each distinct request of the three fetch logs.
SELECT 'listing' AS kind, * EXCLUDE (html), html IS NOT NULL AS has_body FROM listing_pages
UNION SELECT 'article', * EXCLUDE (html), html IS NOT NULL FROM article_pages
UNION SELECT 'download', * EXCLUDE (content), content IS NOT NULL FROM downloads
