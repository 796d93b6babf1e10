-- All columns of trade_forecast but the forecast.
-- uses: trade_current
SELECT archive_id, flow, product_key, year, month, CAST(row_number() OVER series - 1 AS INT) AS history_months,
       value AS actual, lag(value) OVER series AS naive
FROM trade_current WHERE value > 0
WINDOW series AS (PARTITION BY archive_id, flow, product_key ORDER BY year, month)
QUALIFY history_months >= 24 AND lead(value) OVER series IS NULL
