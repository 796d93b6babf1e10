-- uses: quarter_end_filter, investment_by_title, investment_by_sheet_name
SELECT workbook_id, count(*) FILTER (method = 'title') AS title_rows, count(*) FILTER (method = 'name') AS name_rows,
       count(*) FILTER (method = 'both') AS common_rows, CASE
           WHEN title_rows = 0 THEN if(name_rows = 0, 'neither', 'name_only')
           WHEN name_rows = 0 THEN 'title_only'
           WHEN title_rows = name_rows AND name_rows = common_rows THEN 'same'
           ELSE 'different'
       END AS verdict
FROM quarter_end_filter LEFT JOIN (
    SELECT workbook_id, 'title' AS method FROM investment_by_title
    UNION ALL SELECT workbook_id, 'name' FROM investment_by_sheet_name
    UNION ALL SELECT workbook_id, 'both' FROM (
        SELECT workbook_id, vintage, investment_type, value FROM investment_by_title
        INTERSECT ALL SELECT workbook_id, vintage, investment_type, value FROM investment_by_sheet_name
    )
) USING (workbook_id)
GROUP BY workbook_id
