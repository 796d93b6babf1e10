-- uses: trade
WITH pairs AS (
    SELECT workbook_id, lag(workbook_id) OVER (
               PARTITION BY archive_id, report_year, report_month ORDER BY loaded_at, workbook_id
           ) AS previous_workbook_id
    FROM (SELECT DISTINCT workbook_id, archive_id, report_year, report_month, loaded_at FROM sheet_rows)
    QUALIFY previous_workbook_id IS NOT NULL
), figures AS (
    SELECT workbook_id AS source, flow, key_of(product) AS product_key, quantity, value
    FROM trade WHERE vintage = 'reported' AND product_key <> ''
    QUALIFY row_number() OVER (PARTITION BY workbook_id, flow, product_key ORDER BY row_pos) = 1
)
SELECT workbook_id, flow, product_key, previous_workbook_id,
       CASE WHEN o.source IS NULL THEN 'added' WHEN n.source IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.quantity AS old_quantity, n.quantity AS new_quantity, o.value AS old_value, n.value AS new_value
FROM (SELECT * FROM pairs JOIN figures ON source = previous_workbook_id) o
FULL JOIN (SELECT * FROM pairs JOIN figures ON source = workbook_id) n
    USING (workbook_id, previous_workbook_id, flow, product_key)
WHERE change <> 'changed' OR o.quantity IS DISTINCT FROM n.quantity OR o.value IS DISTINCT FROM n.value
