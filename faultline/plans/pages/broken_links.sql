SELECT regexp_extract(referrer, '^[^?#]*') AS from_page, path, count(*) AS hit_count, count(DISTINCT ip) AS client_count,
    min(log_ts) AS first_seen, max(log_ts) AS last_seen, last_served
FROM requests
LEFT JOIN (SELECT path, max(log_ts) AS last_served FROM requests WHERE status < 400 GROUP BY path) USING (path)
WHERE status = 404 AND referrer NOT IN ('', '-') AND log_ts IS NOT NULL AND url IS NOT NULL
GROUP BY ALL
