-- uses: readable_rows
SELECT * FROM (
    SELECT workbook_id, report_year, sheet_idx, name_key, row_idx,
           CAST(generate_subscripts(cells, 1) - 1 AS INT) AS col_idx,
           unnest(cells) AS cell, unnest(texts) AS cell_text, unnest(figures) AS value
    FROM readable_rows
) WHERE cell IS NOT NULL
