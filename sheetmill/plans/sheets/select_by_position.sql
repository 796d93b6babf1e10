-- uses: readable_rows
SELECT workbook_id, sheet_idx, row_idx, texts[2] AS label,
       figures[3] AS figure_2, figures[4] AS figure_3, figures[6] AS figure_5, figures[7] AS figure_6
FROM readable_rows
