WITH chosen AS (
    SELECT DISTINCT ON (fetch_id) fetch_id, url, coalesce(link_date, 'unknown_date') AS export_date
    FROM page_links ORDER BY coalesce(link_date, '00000000') DESC, url DESC
)
SELECT fetch_id,
       CASE WHEN url IS NOT NULL THEN 'ok' WHEN http_status BETWEEN 200 AND 399 THEN 'no_link'
            ELSE 'fetch_failed' END AS outcome,
       url, export_date
FROM download_pages LEFT JOIN chosen USING (fetch_id)
