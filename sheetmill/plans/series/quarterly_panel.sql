-- uses: trade_balance, investment_backfill
SELECT * FROM (
    SELECT archive_id, year, (month + 2) // 3 AS quarter, if(count(exports) = 3, sum(exports), NULL) AS exports,
           if(count(imports) = 3, sum(imports), NULL) AS imports
    FROM trade_balance GROUP BY ALL
)
FULL JOIN (
    SELECT archive_id, year, quarter, sum(value) AS investment, vintage = 'restated' AS investment_filled
    FROM investment_backfill JOIN (SELECT DISTINCT workbook_id, loaded_at FROM investment_facts) USING (workbook_id)
    GROUP BY archive_id, year, quarter, vintage, loaded_at, workbook_id
    QUALIFY row_number() OVER (PARTITION BY archive_id, year, quarter ORDER BY loaded_at DESC, workbook_id DESC) = 1
) USING (archive_id, year, quarter)
