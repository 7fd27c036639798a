SELECT log_ts - to_seconds(back) AS window_start, window_start + INTERVAL 5 SECOND AS window_end, url, ip,
    sum(copies)::BIGINT AS error_count
FROM (SELECT *, unnest(range(5)) AS back FROM topic_requests WHERE status >= 400 AND log_ts IS NOT NULL)
GROUP BY window_start, url, ip
HAVING error_count > 5
