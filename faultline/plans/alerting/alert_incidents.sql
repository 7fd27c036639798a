WITH alerts AS (
    SELECT window_start, url, ip, max(error_count) AS errors,
        window_start > lag(window_start) OVER (PARTITION BY url, ip ORDER BY window_start) + INTERVAL 60 SECOND AS after_gap
    FROM alert_lines
    GROUP BY window_start, url, ip
),
numbered AS (
    SELECT *, sum(if(after_gap, 1, 0)) OVER (PARTITION BY url, ip ORDER BY window_start) AS incident FROM alerts
)
SELECT url, ip, min(window_start) AS incident_start, max(window_start) + INTERVAL 5 SECOND AS incident_end,
    count(*) AS alert_count, sum(errors)::BIGINT AS error_count, max(errors) AS peak_count
FROM numbered
GROUP BY url, ip, incident
