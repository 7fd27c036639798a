WITH numbered AS (
    SELECT *, sum(if(status < 500, 1, 0)) OVER in_order AS run, lead(log_ts) OVER in_order AS next_ts,
        row_number() OVER in_order AS position
    FROM (SELECT DISTINCT * FROM requests WHERE log_ts IS NOT NULL AND url IS NOT NULL AND status IS NOT NULL)
    WINDOW in_order AS (PARTITION BY path ORDER BY log_ts, request_id)
)
SELECT arg_min(request_id, position) AS first_request_id, path, min(log_ts) AS outage_start, max(log_ts) AS last_failure,
    arg_max_null(next_ts, position) AS recovered_ts, count(*) AS failed_count, count(DISTINCT ip) AS client_count
FROM numbered
WHERE status >= 500
GROUP BY path, run
HAVING failed_count >= 5
