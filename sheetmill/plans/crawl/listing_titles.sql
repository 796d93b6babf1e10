-- uses: page_numbers, parsed_listings
SELECT archive_id, page_no, CAST(generate_subscripts(titles, 1) - 1 AS INT) AS pos, unnest(titles) AS title
FROM page_numbers JOIN parsed_listings USING (fetch_id)
