-- uses: trade_current
SELECT ['area_product', 'area', 'product', 'all'][grouping(area, product_key) + 1] AS level, flow, year, area,
       product_key, sum(value) AS value, count(DISTINCT archive_id) AS archives
FROM (
    SELECT trade_current.*, coalesce(area, 'unknown') AS area
    FROM trade_current LEFT JOIN report_archives USING (archive_id)
    WHERE value IS NOT NULL AND product_key <> 'otonguyenchiec'
)
GROUP BY flow, year, CUBE (area, product_key)
