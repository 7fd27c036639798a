SELECT DISTINCT partition_id, msg_offset, log_ts::DATE AS log_day, log_ts, ip, method, url, http_version, status,
    size_bytes, referrer, user_agent, copies
FROM topic_requests
WHERE log_ts IS NOT NULL
