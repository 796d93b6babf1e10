-- uses: listing_titles
SELECT * FROM listing_titles WHERE key_of(title) LIKE '%baocaotinhhinhkinhtexahoi%'
