SELECT line_id, ip, log_ts, nullif(method, '') AS method, url, nullif(http_version, '') AS http_version,
    coalesce(status, 0) AS status, size_bytes,
    if(is_combined, referrer, NULL) AS referrer, if(is_combined, user_agent, NULL) AS user_agent
FROM parsed_lines
WHERE feed = 'archive' AND NOT is_unwrapped
