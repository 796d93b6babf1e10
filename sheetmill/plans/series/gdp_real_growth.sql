WITH quarters AS (
    SELECT archive_id, sector_key, year, quarter, max(value) FILTER (price_basis = 'current') AS current_value,
           max(value) FILTER (price_basis = 'constant') AS constant_value
    FROM (
        SELECT *, key_of(sector) AS sector_key FROM gdp_facts WHERE quarter IS NOT NULL AND sector_key <> ''
        QUALIFY row_number() OVER (
            PARTITION BY archive_id, sector_key, year, quarter, price_basis
            ORDER BY report_year DESC, report_month DESC, loaded_at DESC, workbook_id DESC, row_pos
        ) = 1
    )
    GROUP BY ALL
)
SELECT quarters.*, CASE WHEN constant_value > 0 THEN 100 * (current_value / constant_value) END AS deflator,
       CASE WHEN base > 0 THEN 100 * ((constant_value - base) / base) END AS real_growth_pct
FROM quarters
LEFT JOIN (SELECT archive_id, sector_key, year + 1 AS year, quarter, constant_value AS base FROM quarters)
    USING (archive_id, sector_key, year, quarter)
