SELECT partition_id, arrival_day, count(*) AS message_count, count(*) FILTER (lag > 10000) AS late_count,
    count(*) FILTER (lag < 0) AS future_count,
    list(lag ORDER BY lag)[(count(*) * 50 + 99) // 100] AS p50_ms,
    list(lag ORDER BY lag)[(count(*) * 99 + 99) // 100] AS p99_ms, max(lag) AS max_ms
FROM (
    SELECT DISTINCT partition_id, msg_offset, broker_ts::DATE AS arrival_day,
        floor((epoch_us(broker_ts) - epoch_us(log_ts)) / 1000)::BIGINT AS lag
    FROM topic_requests
    WHERE log_ts IS NOT NULL
)
GROUP BY ALL
