-- uses: titles_until_marker, links_until_marker
SELECT archive_id, seq, t.page_no, title, link
FROM titles_until_marker t LEFT JOIN links_until_marker USING (archive_id, seq)
