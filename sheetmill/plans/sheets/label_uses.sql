-- uses: readable_rows
SELECT archive_id, report_year, key_of(texts[2]) AS label_key FROM readable_rows WHERE label_key <> ''
