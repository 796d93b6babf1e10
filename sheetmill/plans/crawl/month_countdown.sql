-- uses: titles_until_marker, title_period
WITH RECURSIVE reports AS (
    SELECT archive_id, seq, title, title_year AS report_year, title_month,
           row_number() OVER (PARTITION BY archive_id ORDER BY seq) AS nth
    FROM titles_until_marker NATURAL JOIN title_period
), counted AS (
    SELECT *, title_month AS report_month FROM reports WHERE nth = 1
    UNION ALL
    SELECT r.*, coalesce((c.report_month + 10) % 12 + 1, r.title_month)
    FROM counted c JOIN reports r ON r.archive_id = c.archive_id AND r.nth = c.nth + 1
)
SELECT * EXCLUDE (nth) FROM counted
