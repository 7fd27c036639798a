WITH marked AS (
    SELECT *, log_ts > lag(log_ts) OVER (PARTITION BY ip ORDER BY log_ts) + INTERVAL 30 SECOND AS after_gap
    FROM topic_requests
    WHERE status >= 400 AND log_ts IS NOT NULL
),
numbered AS (
    SELECT *, sum(if(after_gap, 1, 0)) OVER (PARTITION BY ip ORDER BY log_ts) AS episode FROM marked
)
SELECT ip, min(log_ts) AS episode_start, max(log_ts) AS episode_end, sum(copies)::BIGINT AS error_count,
    sum(if(status >= 500, copies, 0))::BIGINT AS server_error_count
FROM numbered
GROUP BY ip, episode
HAVING error_count > 1
