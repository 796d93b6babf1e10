WITH printed AS (
    SELECT archive_id, flow, year * 12 + month - 1 AS period, list(DISTINCT vintage) AS vintages
    FROM trade_facts GROUP BY ALL
), missing AS (
    SELECT *, period - row_number() OVER (PARTITION BY archive_id, flow ORDER BY period) AS gap
    FROM (
        SELECT archive_id, flow, unnest(range(min(period), max(period))) AS period
        FROM printed WHERE list_contains(vintages, 'reported') GROUP BY archive_id, flow
    )
    LEFT JOIN printed USING (archive_id, flow, period)
    WHERE vintages IS NULL OR NOT list_contains(vintages, 'reported')
)
SELECT archive_id, flow, CAST(period // 12 AS INT) AS year, CAST(period % 12 + 1 AS INT) AS month,
       CAST(count(*) OVER (PARTITION BY archive_id, flow, gap) AS INT) AS gap_months, vintages IS NOT NULL AS fillable
FROM missing
