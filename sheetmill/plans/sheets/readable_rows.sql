-- Each distinct sheet row with its cells as texts and as figures. Lists count from 1.
SELECT *, key_of(sheet_name) AS name_key, key_of(texts[1]) AS lead_key,
       max(row_idx) OVER (PARTITION BY workbook_id, sheet_idx) AS end_row
FROM (
    SELECT *,
           list_transform(cells, lambda c: CASE WHEN c.kind = 'text' THEN c.text END) AS texts,
           list_transform(cells, lambda c: TRY_CAST(CASE
               WHEN c.kind = 'number' THEN CAST(c.num AS VARCHAR)
               WHEN c.kind = 'text' AND regexp_full_match(c.text, ' *-?[0-9]+(\.[0-9]+)? *') THEN c.text
           END AS DECIMAL(28, 6))) AS figures
    FROM (SELECT DISTINCT * FROM sheet_rows)
)
