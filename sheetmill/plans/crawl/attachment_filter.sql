-- uses: page_anchors
SELECT * FROM page_anchors WHERE href LIKE '%.xls' OR href LIKE '%.xlsx'
