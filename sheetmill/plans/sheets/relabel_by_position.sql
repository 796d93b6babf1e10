-- uses: trade_rows
SELECT workbook_id, sheet_idx, row_idx, row_pos, texts[2] AS printed_label, product AS label
FROM trade_rows WHERE is_old AND product IS DISTINCT FROM texts[2]
