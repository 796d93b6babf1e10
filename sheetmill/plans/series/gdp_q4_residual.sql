SELECT archive_id, year, price_basis, key_of(sector) AS sector_key, CASE
           WHEN count(*) > count(DISTINCT coalesce(quarter, 0)) THEN 'ambiguous'
           WHEN count(f.value) < 4 THEN 'incomplete'
           ELSE 'ok'
       END AS status,
       TRY_CAST(if(status = 'ok', sum(if(quarter IS NULL, f.value, -f.value)), NULL) AS DECIMAL(28, 6)) AS value
FROM (SELECT DISTINCT * FROM gdp_facts) f
WHERE vintage = 'reported' AND quarter IS DISTINCT FROM 4 AND sector_key <> ''
GROUP BY archive_id, year, price_basis, sector_key
HAVING bool_or(quarter IS NULL)
