-- uses: page_numbers, parsed_listings
SELECT archive_id, page_no, CAST(generate_subscripts(links, 1) - 1 AS INT) AS pos, unnest(links) AS href
FROM page_numbers JOIN parsed_listings USING (fetch_id)
