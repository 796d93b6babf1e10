-- uses: trade_current
SELECT archive_id, flow, year, product_key, arg_max(product, month) AS product,
       max(value) FILTER (month = 1) AS value_of_month_1, max(value) FILTER (month = 2) AS value_of_month_2,
       max(value) FILTER (month = 3) AS value_of_month_3, max(value) FILTER (month = 4) AS value_of_month_4,
       max(value) FILTER (month = 5) AS value_of_month_5, max(value) FILTER (month = 6) AS value_of_month_6,
       max(value) FILTER (month = 7) AS value_of_month_7, max(value) FILTER (month = 8) AS value_of_month_8,
       max(value) FILTER (month = 9) AS value_of_month_9, max(value) FILTER (month = 10) AS value_of_month_10,
       max(value) FILTER (month = 11) AS value_of_month_11, max(value) FILTER (month = 12) AS value_of_month_12
FROM trade_current GROUP BY ALL
