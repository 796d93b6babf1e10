-- uses: trade_revisions
SELECT flow, product_key, count(*) AS pairs, slope, exp(intercept) AS factor,
       sqrt(avg(pow(y - intercept - slope * x, 2))) AS rmse
FROM (
    SELECT *, regr_slope(y, x) OVER product AS slope, regr_intercept(y, x) OVER product AS intercept
    FROM (
        SELECT *, ln(reported_value) AS x, ln(restated_value) AS y
        FROM trade_revisions WHERE reported_value > 0 AND restated_value > 0
    )
    WINDOW product AS (PARTITION BY flow, product_key)
)
GROUP BY flow, product_key, slope, intercept
HAVING count(*) >= 10 AND count(DISTINCT reported_value) >= 2
