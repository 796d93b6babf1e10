-- uses: trade_current
SELECT archive_id, flow, year, CAST(row_number() OVER (yearly ORDER BY value DESC, product_key) AS INT) AS place,
       product_key, value, months, CASE WHEN sum(value) OVER yearly > 0 THEN value / sum(value) OVER yearly END AS share
FROM (
    SELECT archive_id, flow, year, product_key, sum(value) AS value, count(*) AS months
    FROM trade_current WHERE value IS NOT NULL AND product_key <> 'otonguyenchiec' GROUP BY ALL
)
WINDOW yearly AS (PARTITION BY archive_id, flow, year)
QUALIFY place <= 5
