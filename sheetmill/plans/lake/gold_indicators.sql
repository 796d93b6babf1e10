WITH printed AS (
    SELECT * EXCLUDE (quarter, month), coalesce(quarter, 0) AS quarter, coalesce(month, 0) AS month FROM (
        SELECT *, 'trade' AS dataset, flow AS series, product AS spelling FROM trade_facts
        UNION ALL BY NAME SELECT *, 'gdp' AS dataset, price_basis AS series, sector AS spelling FROM gdp_facts
        UNION ALL BY NAME
        SELECT *, 'investment' AS dataset, 'investment' AS series, investment_type AS spelling FROM investment_facts
    )
), counting AS (
    SELECT *, key_of(spelling) AS label_key FROM printed
    QUALIFY rank() OVER (PARTITION BY archive_id, dataset, series, year, quarter, month
                         ORDER BY report_year DESC, report_month DESC, loaded_at DESC, workbook_id DESC) = 1
), kept AS (
    SELECT * FROM counting WHERE label_key <> ''
    QUALIFY row_number() OVER (PARTITION BY archive_id, dataset, series, label_key, year, quarter, month
                               ORDER BY row_pos, vintage) = 1
), labels AS (
    SELECT dataset, series, label_key, spelling AS label FROM kept GROUP BY dataset, series, label_key, spelling
    QUALIFY row_number() OVER (PARTITION BY dataset, series, label_key ORDER BY count(*) DESC, spelling) = 1
)
SELECT archive_id, office, area, dataset, series, label_key, label, year, quarter, month,
       workbook_id, vintage, quantity, value, unit
FROM kept JOIN labels USING (dataset, series, label_key) LEFT JOIN report_archives USING (archive_id)
