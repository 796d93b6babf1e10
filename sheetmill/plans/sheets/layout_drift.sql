WITH reports AS (
    SELECT archive_id, report_year, report_month, list(DISTINCT key_of(sheet_name)) AS sheet_keys
    FROM sheet_rows GROUP BY archive_id, report_year, report_month, loaded_at, workbook_id
    QUALIFY row_number() OVER (
        PARTITION BY archive_id, report_year, report_month ORDER BY loaded_at DESC, workbook_id DESC
    ) = 1
)
SELECT archive_id, report_year, report_month, sheet_key, if(list_contains(now, sheet_key), 'added', 'removed') AS change
FROM (
    SELECT n.*, n.sheet_keys AS now, o.sheet_keys AS earlier,
           unnest(list_distinct(list_concat(n.sheet_keys, o.sheet_keys))) AS sheet_key
    FROM reports n JOIN reports o
        ON n.archive_id = o.archive_id AND n.report_year * 12 + n.report_month = o.report_year * 12 + o.report_month + 3
)
WHERE list_contains(now, sheet_key) <> list_contains(earlier, sheet_key)
