SELECT failure.request_id, failure.ip, failure.url, failure.log_ts, min(success.log_ts) AS recovered_ts
FROM http_requests AS failure
LEFT JOIN (SELECT * FROM http_requests WHERE status BETWEEN 200 AND 399) AS success
    ON success.ip = failure.ip AND success.url = failure.url
    AND success.log_ts > failure.log_ts AND success.log_ts <= failure.log_ts + INTERVAL 60 SECOND
WHERE failure.status >= 500 AND failure.ip IS NOT NULL AND failure.url IS NOT NULL AND failure.log_ts IS NOT NULL
GROUP BY ALL
