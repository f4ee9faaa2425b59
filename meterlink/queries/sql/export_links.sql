SELECT url, coalesce(link_date, 'unknown_date') AS export_date, count(*) AS fetches,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM page_links
GROUP BY url, link_date
