-- uses: fetched_articles
SELECT archive_id, url, CAST(generate_subscripts(links, 1) - 1 AS INT) AS pos, unnest(links) AS href
FROM fetched_articles
