WITH windows AS (
    SELECT lateness_seconds, sum(copies) AS errors,
        sum(if(broker_ts BETWEEN log_ts AND log_ts + to_seconds(lateness_seconds), copies, 0)) AS kept
    FROM (SELECT *, unnest([1, 10, 60, 600, 3600, 21600]) AS lateness_seconds FROM topic_requests)
    WHERE status >= 400 AND log_ts IS NOT NULL
    GROUP BY lateness_seconds, time_bucket(INTERVAL 5 SECOND, log_ts), url, ip
)
SELECT lateness_seconds, sum(kept)::BIGINT AS kept_errors, sum(errors - kept)::BIGINT AS dropped_errors,
    count(*) FILTER (kept > 1) AS kept_alerts, count(*) FILTER (errors > 1 AND kept <= 1) AS lost_alerts
FROM windows
GROUP BY lateness_seconds
