-- uses: listing_titles, listing_links
SELECT archive_id, CAST(row_number() OVER (PARTITION BY archive_id ORDER BY page_no, pos) - 1 AS INT) AS seq,
       page_no, pos, href AS link
FROM (
    SELECT * FROM listing_links l
    WHERE NOT EXISTS (
        SELECT 1 FROM listing_titles t
        WHERE t.archive_id = l.archive_id AND t.page_no < l.page_no AND title LIKE '%2024%'
    )
    QUALIFY NOT bool_or(href LIKE '%2024%') OVER (PARTITION BY archive_id, page_no ORDER BY pos)
)
