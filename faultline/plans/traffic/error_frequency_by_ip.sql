SELECT ip, sum(copies)::BIGINT AS request_count, sum(if(status >= 400, copies, 0))::BIGINT AS error_count,
    error_count / request_count AS error_rate
FROM topic_requests
GROUP BY ip
