WITH errors AS (
    SELECT url, ip, second, floor(second / 5) AS slot FROM requests
    WHERE status >= 400 AND second IS NOT NULL AND url IS NOT NULL AND ip IS NOT NULL
),
bursts AS (
    SELECT DISTINCT url, ip, second, count(*) OVER (PARTITION BY url, ip ORDER BY second RANGE 4 PRECEDING) AS error_count
    FROM errors
    QUALIFY error_count > 5
),
windows AS (SELECT url, ip, slot, count(*) AS errors FROM errors GROUP BY ALL)
SELECT url, ip, to_timestamp(second) AS log_ts, error_count, max(errors) AS best_window_count
FROM bursts JOIN windows USING (url, ip)
WHERE slot BETWEEN floor((second - 4) / 5) AND floor(second / 5)
GROUP BY ALL
HAVING best_window_count <= 5
