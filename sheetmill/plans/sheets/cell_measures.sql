-- uses: readable_cells
SELECT workbook_id, sheet_idx, row_idx, col_idx, cell.kind AS kind, value
FROM readable_cells WHERE col_idx IN (2, 3, 5, 6)
