-- uses: price_basis_rows
SELECT *, coalesce(texts[2], texts[1]) AS sector,
       row_idx - 1 - min(row_idx) FILTER (lead_key = 'tongso') OVER (PARTITION BY workbook_id, price_basis) AS row_pos
FROM price_basis_rows WHERE report_year <= 2018 AND report_month = 12
QUALIFY row_pos >= 0 AND sector IS NOT NULL
