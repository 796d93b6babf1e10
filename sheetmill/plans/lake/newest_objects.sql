SELECT *, count(*) OVER (PARTITION BY archive_id, path) AS writes FROM bronze_objects
QUALIFY row_number() OVER (PARTITION BY archive_id, path ORDER BY stored_at DESC, put_id DESC) = 1
