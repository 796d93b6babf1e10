-- The counts that approx_label_counts estimates.
-- uses: label_uses
SELECT report_year, count(DISTINCT label_key) AS labels, count(DISTINCT (archive_id, label_key)) AS series,
       (SELECT count(DISTINCT label_key) FROM label_uses e WHERE e.report_year <= u.report_year) AS labels_so_far
FROM label_uses u GROUP BY report_year
