WITH totals AS (SELECT count(status) AS requests, count(*) FILTER (status >= 400) AS errors FROM http_requests),
patterns AS (
    SELECT method, path, http_version, user_agent, count(*) AS request_count, count(*) FILTER (status >= 400) AS error_count,
        bit_count(grouping(method, path, http_version, user_agent)) AS left_open
    FROM requests
    WHERE status IS NOT NULL
    GROUP BY CUBE (method, path, http_version, user_agent)
)
SELECT method, path, http_version, user_agent, request_count, error_count,
    (error_count / request_count) / (SELECT errors / requests FROM totals) AS lift
FROM patterns
WHERE left_open BETWEEN 1 AND 3 AND left_open = 4 - list_count([method, path, http_version, user_agent])
    AND error_count > 0 AND 200 * error_count >= (SELECT errors FROM totals)
    AND error_count * (SELECT requests FROM totals) >= 2 * request_count * (SELECT errors FROM totals)
