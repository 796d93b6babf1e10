WITH figures AS (
    SELECT *, key_of(product) AS product_key
    FROM (
        SELECT * FROM trade_facts
        QUALIFY rank() OVER (
            PARTITION BY archive_id, flow, year, month, vintage ORDER BY loaded_at DESC, workbook_id DESC
        ) = 1
    )
    WHERE product_key <> ''
    QUALIFY row_number() OVER (PARTITION BY archive_id, flow, year, month, vintage, product_key ORDER BY row_pos) = 1
)
SELECT archive_id, flow, year, month, product_key, a.value AS reported_value, b.value AS restated_value,
       CAST(b.value - a.value AS DECIMAL(38, 6)) AS revision,
       100 * (revision / nullif(abs(a.value), 0)) AS revision_pct
FROM figures a JOIN figures b USING (archive_id, flow, year, month, product_key)
WHERE a.vintage = 'reported' AND b.vintage = 'restated' AND a.value IS NOT NULL AND b.value IS NOT NULL
