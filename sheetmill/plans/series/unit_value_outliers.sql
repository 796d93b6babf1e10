-- uses: trade_current
SELECT archive_id, flow, product_key, year, month, value / quantity AS unit_value,
       median(value / quantity) OVER series AS median_unit_value
FROM trade_current WHERE quantity > 0 AND value > 0
WINDOW series AS (PARTITION BY archive_id, flow, product_key)
QUALIFY count(*) OVER series >= 5 AND unit_value NOT BETWEEN median_unit_value / 10 AND median_unit_value * 10
