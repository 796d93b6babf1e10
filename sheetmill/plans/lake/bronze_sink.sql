-- uses: newest_objects, path_period
SELECT archive_id, path, report_year, report_month, octet_length(content) AS size, sha256(content) AS sha256
FROM newest_objects JOIN path_period USING (archive_id, path)
