SELECT archive_id, if(suffix = '', 1, TRY_CAST(suffix[8:] AS INT)) AS page_no, url,
       first(fetch_id ORDER BY fetched_at DESC, fetch_id DESC) AS fetch_id, count(DISTINCT fetch_id) AS fetches
FROM (
    SELECT *, url[length(base_url) + 1:] AS suffix FROM listing_pages JOIN report_archives USING (archive_id)
    WHERE status = 200 AND html IS NOT NULL AND starts_with(url, base_url)
)
WHERE regexp_full_match(suffix, '(\?paged=([2-9]|[1-9][0-9]{1,8}))?')
GROUP BY archive_id, suffix, url
