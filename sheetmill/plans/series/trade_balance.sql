-- uses: trade_current
SELECT *, exports - imports AS balance, sum(exports - imports) OVER so_far AS ytd_balance,
       CAST(count(exports - imports) OVER so_far AS INT) AS ytd_months
FROM (
    SELECT archive_id, year, month, sum(value) FILTER (flow = 'export') AS exports,
           sum(value) FILTER (flow = 'import') AS imports
    FROM trade_current WHERE product_key <> 'otonguyenchiec' GROUP BY ALL
)
WINDOW so_far AS (PARTITION BY archive_id, year ORDER BY month)
