SELECT archive_id, path, if(dated, TRY_CAST(parts[2] AS INT), NULL) AS report_year,
       if(dated, TRY_CAST(parts[3] AS INT), NULL) AS report_month
FROM (
    SELECT DISTINCT archive_id, path, string_split(path, '/') AS parts,
           len(parts) >= 4 AND regexp_full_match(parts[2], '[0-9]{4}') AND regexp_full_match(parts[3], '[0-9]{1,2}')
               AND TRY_CAST(parts[3] AS INT) BETWEEN 1 AND 12 AS dated
    FROM bronze_objects
)
