WITH on_time AS (
    SELECT * FROM topic_requests WHERE status >= 400 AND log_ts BETWEEN broker_ts - INTERVAL 10 SECOND AND broker_ts
)
SELECT time_bucket(INTERVAL 5 SECOND, log_ts) AS window_start, window_start + INTERVAL 5 SECOND AS window_end,
    url, ip, sum(copies)::BIGINT AS error_count
FROM on_time
WHERE window_start + INTERVAL 15 SECOND <= (SELECT max(log_ts) FROM on_time)
GROUP BY window_start, url, ip
HAVING error_count > 1
