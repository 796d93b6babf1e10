-- uses: crawled_objects
SELECT archive_id, path, report_year, report_month, octet_length(content) AS size, sha256(content) AS sha256
FROM crawled_objects
