-- uses: listing_titles
SELECT archive_id, CAST(row_number() OVER (PARTITION BY archive_id ORDER BY page_no, pos) - 1 AS INT) AS seq,
       page_no, pos, title
FROM listing_titles
