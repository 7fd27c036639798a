SELECT window_start, url, ip, max(error_count) AS error_count, count(*) AS times_written, min(line_id) AS first_line_id
FROM alert_lines
GROUP BY ALL
