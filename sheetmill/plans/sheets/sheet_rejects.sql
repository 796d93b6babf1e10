-- uses: expected_tables, readable_rows, trade, gdp, investment_by_title
SELECT workbook_id, archive_id, report_year, report_month, item, CASE
           WHEN count(sheet_idx) < count(*) THEN 'no_sheet'
           WHEN NOT bool_and(coalesce(CASE
               WHEN layout LIKE 'trade%' THEN has_commodities
               WHEN layout = 'gdp_annual' THEN has_total
               ELSE has_label
           END, false)) THEN 'no_start'
           WHEN count(gave_facts) < count(*) THEN 'no_rows'
       END AS reason
FROM expected_tables
LEFT JOIN (
    SELECT workbook_id, sheet_idx, bool_or(lead_key LIKE '%mathangchuyeu%') AS has_commodities,
           bool_or(lead_key = 'tongso') AS has_total, bool_or(texts[2] IS NOT NULL) AS has_label
    FROM readable_rows GROUP BY ALL
) USING (workbook_id, sheet_idx)
LEFT JOIN (
    SELECT workbook_id, flow AS series, true AS gave_facts FROM trade
    UNION SELECT workbook_id, price_basis, true FROM gdp
    UNION SELECT workbook_id, 'investment', true FROM investment_by_title
) USING (workbook_id, series)
GROUP BY workbook_id, archive_id, report_year, report_month, item
HAVING reason IS NOT NULL
