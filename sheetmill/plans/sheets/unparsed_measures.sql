-- uses: trade_rows
SELECT workbook_id, flow, row_pos, if(is_old AND col_idx <= 3, 'restated', 'reported') AS vintage,
       if(col_idx IN (2, 5), 'quantity', 'value') AS measure, sheet_idx, row_idx, col_idx,
       cells[col_idx + 1].kind AS kind, texts[col_idx + 1] AS cell_text
FROM (SELECT *, unnest(if(is_old, [2, 3, 5, 6], [2, 3])) AS col_idx FROM trade_rows)
WHERE cells[col_idx + 1] IS NOT NULL AND figures[col_idx + 1] IS NULL
