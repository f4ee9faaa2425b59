SELECT page_url, to_timestamp(floor(epoch(fetched_at) / 86400) * 86400) AS window_start,
       count(*) AS fetches,
       count(*) FILTER (http_status IS NULL OR http_status NOT BETWEEN 200 AND 399)
           AS failed_fetches,
       max(newest) AS newest_export_date
FROM download_pages
LEFT JOIN (SELECT fetch_id, max(link_date) AS newest FROM page_links GROUP BY ALL) USING (fetch_id)
GROUP BY page_url, window_start
