WITH hours AS (
    SELECT path, time_bucket(INTERVAL 1 HOUR, log_ts) AS hour_start, count(*) AS error_count
    FROM requests
    WHERE status >= 400 AND log_ts IS NOT NULL AND url IS NOT NULL
    GROUP BY ALL
),
judged AS (
    SELECT hours.*, coalesce(sum(earlier.error_count), 0) AS total,
        24 * coalesce(sum(earlier.error_count * earlier.error_count), 0) - total * total AS spread
    FROM hours LEFT JOIN hours AS earlier ON earlier.path = hours.path
        AND earlier.hour_start >= hours.hour_start - INTERVAL 24 HOUR AND earlier.hour_start < hours.hour_start
    WHERE hours.error_count >= 5 AND hours.hour_start >= (SELECT min(hour_start) FROM hours) + INTERVAL 24 HOUR
    GROUP BY hours.path, hours.hour_start, hours.error_count
)
SELECT path, hour_start, error_count, total / 24 AS baseline_mean, sqrt(spread) / 24 AS baseline_sd
FROM judged
WHERE 24 * error_count > total AND (24 * error_count - total) * (24 * error_count - total) > 9 * spread
