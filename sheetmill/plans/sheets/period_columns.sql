-- uses: expected_tables
SELECT workbook_id, sheet_idx, layout, item, CAST(year(described) AS INT) AS year,
       CAST(if(span = 3, quarter(described), NULL) AS INT) AS quarter,
       CAST(if(span = 1, month(described), NULL) AS INT) AS month, series, vintage,
       CASE WHEN layout = 'trade_two_month' AND vintage = 'reported' THEN 5 WHEN span = 1 THEN 2 END AS quantity_col,
       CASE
           WHEN span = 1 THEN quantity_col + 1
           WHEN layout = 'gdp_single_sheet' THEN if(series = 'current', 2, 5)
           ELSE if(vintage = 'restated', 2, 3)
       END AS value_col
FROM (
    SELECT *, make_date(report_year, report_month, 1) - to_months(if(vintage = 'restated', span, 0)) AS described
    FROM (
        SELECT *, CASE WHEN layout LIKE 'trade%' THEN 1 WHEN layout = 'gdp_annual' THEN 12 ELSE 3 END AS span,
               unnest(if(layout IN ('trade_one_month', 'gdp_single_sheet'), ['reported'], ['reported', 'restated']))
                   AS vintage
        FROM expected_tables
        QUALIFY bool_and(sheet_idx IS NOT NULL) OVER (PARTITION BY workbook_id, item)
    )
)
