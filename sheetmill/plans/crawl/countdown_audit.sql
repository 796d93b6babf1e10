-- uses: month_countdown
SELECT archive_id, count(*) AS reports, count(*) - count(report_year + report_month) AS no_period,
       count(*) FILTER (title_month <> report_month) AS mismatches,
       min(seq) FILTER (title_month <> report_month) AS first_mismatch_seq,
       arg_min((report_month - title_month + 12) % 12, seq) FILTER (title_month <> report_month) AS first_shift
FROM month_countdown GROUP BY archive_id
