-- The sorted values whose quantiles approx_value_quantiles estimates.
SELECT flow, year, list(value ORDER BY value) AS sorted
FROM (SELECT DISTINCT * FROM trade_facts) WHERE vintage = 'reported' AND value IS NOT NULL GROUP BY ALL
