-- uses: list_files
SELECT f.archive_id, f.path, first(f.path) OVER (same ORDER BY f.stored_at, put_id) AS original_path,
       count(*) OVER same AS copies,
       report_year * 100 + report_month
           = first(report_year * 100 + report_month) OVER (same ORDER BY f.stored_at, put_id) AS same_period
FROM list_files f JOIN bronze_objects USING (put_id) WHERE size > 0
WINDOW same AS (PARTITION BY f.archive_id, content)
QUALIFY f.path <> original_path
