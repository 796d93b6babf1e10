-- uses: logged_requests
SELECT archive_id, kind, date_trunc('hour', fetched_at) AS hour_start, count(*) AS fetches,
       count(*) FILTER (status = 200 AND has_body) AS good, count(*) - count(status) AS timeouts,
       count(*) FILTER (status <> 200 OR status = 200 AND NOT has_body) AS failures
FROM logged_requests GROUP BY ALL
