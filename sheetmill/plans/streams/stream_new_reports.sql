-- uses: parsed_listings
SELECT archive_id, title, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
       count(DISTINCT fetch_id) AS fetches
FROM (SELECT *, unnest(titles) AS title FROM listing_pages JOIN parsed_listings USING (fetch_id) WHERE status = 200)
WHERE key_of(title) LIKE '%baocaotinhhinhkinhtexahoi%' GROUP BY ALL
