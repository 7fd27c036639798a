SELECT ip, time_bucket(INTERVAL 10 MINUTE, log_ts) AS window_start, sum(copies)::BIGINT AS request_count,
    (sum(copies) FILTER (status = 404))::BIGINT AS not_found_count,
    count(DISTINCT split_part(url, '?', 1)) FILTER (status = 404) AS missing_paths,
    min(split_part(url, '?', 1)) FILTER (status = 404) AS example_path
FROM archive_requests
WHERE log_ts IS NOT NULL
GROUP BY ALL
HAVING missing_paths >= 10 AND 2 * not_found_count >= request_count
