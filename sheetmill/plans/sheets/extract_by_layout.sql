-- uses: readable_rows
SELECT workbook_id, archive_id, report_year, report_month, layout, row_pos, m.name AS measure, label,
       figures[m.col + 1] AS value
FROM (
    SELECT *, unnest(measures) AS m FROM (
        SELECT *, texts[label_col + 1] AS label,
               row_idx - min(CASE
                   WHEN start_marker IS NULL AND texts[label_col + 1] IS NOT NULL THEN row_idx
                   WHEN contains(lead_key, start_marker) THEN row_idx + 1
               END) OVER (PARTITION BY workbook_id, layout) AS row_pos
        FROM (
            SELECT workbook_id, layout, if(take_last, max(sheet_idx), min(sheet_idx)) AS sheet_idx
            FROM readable_rows
            JOIN sheet_layouts
                ON report_year * 100 + report_month BETWEEN first_period AND coalesce(last_period, 999999)
            WHERE lead_key IS NOT NULL AND len(list_filter(title_keys, lambda k: NOT contains(lead_key, k))) = 0
            GROUP BY workbook_id, layout, take_last
        )
        JOIN sheet_layouts USING (layout)
        JOIN readable_rows USING (workbook_id, sheet_idx)
    )
    WHERE row_pos >= 0 AND row_idx <= end_row - footer_rows AND label IS NOT NULL
)
