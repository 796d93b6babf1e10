-- uses: readable_cells
SELECT report_year, name_key AS sheet_key, col_idx, count(DISTINCT (workbook_id, sheet_idx)) AS sheets,
       count(*) FILTER (cell.kind = 'text') AS text_cells, count(*) FILTER (cell.kind = 'number') AS number_cells,
       count(*) - text_cells - number_cells AS other_cells,
       min(row_idx) FILTER (cell.kind = 'number') AS first_number_row,
       CAST(max(length(cell_text)) AS INT) AS longest_text
FROM readable_cells GROUP BY report_year, name_key, col_idx
