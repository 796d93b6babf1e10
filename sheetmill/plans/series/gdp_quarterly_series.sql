-- uses: gdp
WITH figures AS (
    SELECT *, key_of(sector) AS sector_key
    FROM (
        SELECT * FROM gdp JOIN (SELECT DISTINCT workbook_id, loaded_at FROM sheet_rows) USING (workbook_id)
        WHERE vintage = 'reported'
        QUALIFY rank() OVER (
            PARTITION BY archive_id, report_year, report_month ORDER BY loaded_at DESC, workbook_id DESC
        ) = 1
    )
    WHERE sector_key <> ''
    QUALIFY count(*) OVER (PARTITION BY workbook_id, price_basis, sector_key) = 1
)
SELECT archive_id, price_basis, sector_key, year, quarter, 'reported' AS source, value
FROM figures WHERE quarter IS NOT NULL
UNION ALL
SELECT archive_id, price_basis, sector_key, year, 4, 'residual',
       TRY_CAST(if(count(value) = 4, sum(if(quarter IS NULL, value, -value)), NULL) AS DECIMAL(28, 6))
FROM figures GROUP BY archive_id, price_basis, sector_key, year HAVING bool_or(quarter IS NULL)
