SELECT time_bucket(INTERVAL 5 SECOND, broker_ts) AS window_start, url, ip, sum(copies)::BIGINT AS error_count,
    1::BIGINT AS final_lines
FROM topic_requests
WHERE status >= 400
GROUP BY window_start, url, ip
HAVING error_count > 1
