-- uses: newest_objects
SELECT archive_id, path, put_id, stored_at, octet_length(content) AS size, sha256(content) AS sha256, writes
FROM newest_objects
