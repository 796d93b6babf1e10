SELECT sheet_name,
       lower(sheet_name) LIKE '%gdp%' AS is_gdp,
       regexp_matches(k, 'nk|nhapkhau') AND NOT regexp_matches(k, 'quy|gia') AS is_import,
       regexp_matches(k, 'xk|xuatkhau') AND NOT regexp_matches(k, 'quy|gia') AS is_export,
       k LIKE '%ttxh%' AS is_investment
FROM (SELECT DISTINCT sheet_name, key_of(sheet_name) AS k FROM sheet_rows)
