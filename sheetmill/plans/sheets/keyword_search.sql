-- uses: readable_cells
SELECT * FROM (
    SELECT unnest([
               CASE WHEN k = 'tongso' THEN 'total' END,
               CASE WHEN k LIKE '%mathangchuyeu%' THEN 'commodities' END,
               CASE WHEN k LIKE '%vondautu%' AND k LIKE '%thuchientoanxahoi%' AND k LIKE '%giahienhanh%'
                    THEN 'investment' END,
               CASE WHEN regexp_matches(k, 'nhapkhau|xuatkhau') AND NOT regexp_matches(k, 'quy|gia')
                    THEN 'foreign_trade' END
           ]) AS rule,
           workbook_id, sheet_idx, row_idx, col_idx, cell_text
    FROM (SELECT *, key_of(cell_text) AS k FROM readable_cells)
) WHERE rule IS NOT NULL
