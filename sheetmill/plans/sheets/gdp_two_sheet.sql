-- uses: price_basis_rows
SELECT workbook_id, archive_id, report_year, report_month, price_basis,
       row_idx - min(row_idx) OVER (PARTITION BY workbook_id, price_basis) AS row_pos,
       unnest(['reported', 'restated']) AS vintage, report_year AS year,
       unnest([report_month // 3, report_month // 3 - 1]) AS quarter, texts[2] AS sector,
       unnest([figures[4], figures[3]]) AS value, unit
FROM price_basis_rows LEFT JOIN (
    SELECT workbook_id, price_basis, arg_max(texts[8], row_idx) AS unit
    FROM price_basis_rows WHERE price_basis = 'current' AND texts[8] IS NOT NULL GROUP BY ALL
) USING (workbook_id, price_basis)
WHERE report_year >= 2019 AND report_month IN (6, 9, 12) AND texts[2] IS NOT NULL
