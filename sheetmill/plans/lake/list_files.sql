-- uses: newest_objects, path_period
SELECT archive_id, path, report_year, report_month, split_part(path, '/', -1) AS file_name, put_id, stored_at,
       octet_length(content) AS size
FROM newest_objects JOIN path_period USING (archive_id, path)
WHERE starts_with(path, 'economic_report_excel_files/') AND NOT ends_with(path, '/')
