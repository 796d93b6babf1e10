-- uses: trade
SELECT * EXCLUDE (layout), 'loaded' AS origin FROM trade
UNION ALL BY NAME
SELECT DISTINCT * EXCLUDE (loaded_at), 'kept' AS origin
FROM trade_facts ANTI JOIN trade USING (archive_id, report_year, report_month)
