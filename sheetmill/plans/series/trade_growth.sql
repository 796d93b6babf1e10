-- uses: trade_current
SELECT archive_id, flow, year, month, product_key, value,
       100 * ((value - month_base) / month_base) AS month_growth_pct,
       100 * ((value - year_base) / year_base) AS year_growth_pct, rolling_value
FROM (
    SELECT archive_id, flow, year, month, product_key, value,
           max(base) FILTER (age = 1 AND base > 0) AS month_base, max(base) FILTER (age = 12 AND base > 0) AS year_base,
           CASE WHEN count(base) FILTER (age < 12) = 12 THEN sum(base) FILTER (age < 12) END AS rolling_value
    FROM (
        SELECT a.*, b.value AS base, (a.year - b.year) * 12 + a.month - b.month AS age
        FROM trade_current a JOIN trade_current b USING (archive_id, flow, product_key)
        WHERE age BETWEEN 0 AND 12
    )
    GROUP BY ALL
)
