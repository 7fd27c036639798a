WITH used AS (SELECT log_day, hour(log_ts) AS hour, status FROM requests WHERE log_ts IS NOT NULL AND status IS NOT NULL),
hours AS (
    SELECT max(log_day) AS test_day, greatest(max(log_day) - min(log_day), 1) AS earlier_days, unnest(range(24)) AS hour
    FROM used
    HAVING count(*) > 0
)
SELECT test_day::TIMESTAMPTZ + to_hours(hour) AS hour_start,
    count(*) FILTER (log_day = test_day) AS request_count,
    count(*) FILTER (log_day = test_day AND status >= 400) AS error_count,
    count(*) FILTER (log_day < test_day) / earlier_days AS expected_requests,
    count(*) FILTER (log_day < test_day AND status >= 400) / earlier_days AS expected_errors
FROM hours LEFT JOIN used USING (hour)
GROUP BY test_day, earlier_days, hour
