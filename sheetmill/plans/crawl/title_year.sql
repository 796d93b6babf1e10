-- uses: listing_titles
SELECT *, CASE WHEN regexp_full_match(right(title, 4), '[0-9]{4}') THEN CAST(right(title, 4) AS INT) END AS title_year
FROM listing_titles
