-- uses: parsed_articles
SELECT DISTINCT a.fetch_id AS article_fetch_id, d.fetch_id AS download_fetch_id, a.archive_id, d.url AS attachment_url,
       date_sub('second', a.fetched_at, d.fetched_at) AS delay_seconds, octet_length(content) AS size
FROM article_pages a JOIN parsed_articles USING (fetch_id)
JOIN downloads d
    ON d.archive_id = a.archive_id AND d.url = list_filter(links, lambda l: l LIKE '%.xls' OR l LIKE '%.xlsx')[-1]
WHERE a.status = 200 AND d.status = 200 AND content IS NOT NULL
    AND d.fetched_at BETWEEN a.fetched_at AND a.fetched_at + INTERVAL 1 HOUR
