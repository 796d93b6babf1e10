WITH statements AS (
    SELECT archive_id, price_basis, key_of(sector) AS sector_key, year, coalesce(quarter, 0) AS quarter, value,
           workbook_id, loaded_at
    FROM gdp_facts WHERE sector_key <> ''
    QUALIFY row_number() OVER (
        PARTITION BY workbook_id, price_basis, sector_key, year, quarter ORDER BY row_pos, vintage
    ) = 1
), openings AS (
    SELECT * FROM statements
    WINDOW figure AS (PARTITION BY archive_id, price_basis, sector_key, year, quarter ORDER BY loaded_at, workbook_id)
    QUALIFY lag(workbook_id) OVER figure IS NULL OR value IS DISTINCT FROM lag(value) OVER figure
)
SELECT archive_id, price_basis, sector_key, year, quarter, CAST(row_number() OVER versions AS INT) AS version, value,
       workbook_id, loaded_at AS valid_from, lead(loaded_at) OVER versions AS valid_to
FROM openings
WINDOW versions AS (PARTITION BY archive_id, price_basis, sector_key, year, quarter ORDER BY loaded_at, workbook_id)
