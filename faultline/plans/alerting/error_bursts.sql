SELECT DISTINCT url, ip, to_timestamp(second) AS log_ts,
    count(*) OVER (PARTITION BY url, ip ORDER BY second RANGE 4 PRECEDING) AS error_count
FROM requests
WHERE status >= 400 AND second IS NOT NULL AND url IS NOT NULL AND ip IS NOT NULL
QUALIFY error_count > 5
