SELECT time_bucket(INTERVAL 5 SECOND, log_ts) AS window_start, window_start + INTERVAL 5 SECOND AS window_end,
    url, ip, sum(copies)::BIGINT AS error_count,
    '[' || strftime(window_start, '%Y-%m-%d %H:%M:%S') || '] ALERTE: ' || error_count || ' erreurs pour ' || url
        || ' par ' || ip AS alert_line
FROM archive_requests
WHERE status >= 400 AND log_ts IS NOT NULL
GROUP BY window_start, url, ip
HAVING error_count > 1
