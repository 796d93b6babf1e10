-- uses: resolved_reports
SELECT * EXCLUDE (months) FROM resolved_reports WHERE months = 'title'
