SELECT log_ts::DATE AS log_day, dimension, subject, sum(copies)::BIGINT AS request_count,
    sum(if(status >= 400, copies, 0))::BIGINT AS error_count, error_count / request_count AS error_rate
FROM (SELECT *, unnest(['ip', 'url']) AS dimension, unnest([ip, url]) AS subject FROM topic_requests)
WHERE log_ts IS NOT NULL
GROUP BY log_day, dimension, subject
