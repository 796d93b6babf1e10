-- uses: bronze_sink, crawl_to_bronze
SELECT archive_id, path,
       CASE WHEN n.size IS NULL THEN 'kept' WHEN o.size IS NULL THEN 'inserted' ELSE 'replaced' END AS action,
       coalesce(n.size, o.size) AS size, coalesce(n.sha256, o.sha256) AS sha256
FROM bronze_sink o FULL JOIN crawl_to_bronze n USING (archive_id, path)
