-- uses: concat_pages
SELECT * FROM concat_pages QUALIFY NOT bool_or(title LIKE '%2024%') OVER (PARTITION BY archive_id ORDER BY seq)
