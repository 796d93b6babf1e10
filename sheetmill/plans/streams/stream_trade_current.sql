-- uses: trade_current
SELECT * FROM trade_current
