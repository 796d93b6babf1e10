-- uses: quarter_end_filter
SELECT *, report_month // 3 AS quarter FROM quarter_end_filter
