SELECT archive_id, flow, year, month, key_of(product) AS product_key, product, vintage, workbook_id, quantity, value
FROM (
    SELECT * FROM trade_facts
    QUALIFY rank() OVER (
        PARTITION BY archive_id, flow, year, month
        ORDER BY report_year DESC, report_month DESC, loaded_at DESC, workbook_id DESC
    ) = 1
)
WHERE product_key <> ''
QUALIFY row_number() OVER (PARTITION BY archive_id, flow, year, month, product_key ORDER BY row_pos) = 1
