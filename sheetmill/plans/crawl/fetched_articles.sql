-- uses: parsed_articles
SELECT archive_id, url, fetch_id, links FROM article_pages JOIN parsed_articles USING (fetch_id)
WHERE status = 200 AND html IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY archive_id, url ORDER BY fetched_at DESC, fetch_id DESC) = 1
