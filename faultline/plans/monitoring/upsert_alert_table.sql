SELECT * FROM (
    SELECT window_start, url, ip, max(error_count) AS error_count, 'history' AS origin
    FROM alert_lines
    GROUP BY window_start, url, ip
    UNION ALL
    SELECT time_bucket(INTERVAL 5 SECOND, log_ts) AS window_start, url, ip, sum(copies)::BIGINT, 'topic'
    FROM topic_requests
    WHERE status >= 400 AND log_ts IS NOT NULL
    GROUP BY window_start, url, ip
    HAVING sum(copies) > 1
)
QUALIFY row_number() OVER (PARTITION BY window_start, url, ip ORDER BY origin = 'topic' DESC) = 1
