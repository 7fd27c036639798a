WITH used AS (
    SELECT time_bucket(INTERVAL 1 MINUTE, log_ts) AS minute, status
    FROM http_requests
    WHERE log_ts IS NOT NULL AND status IS NOT NULL
),
minutes AS (
    SELECT minute, count(status) AS requests, count(*) FILTER (status >= 500) AS errors,
        unnest([
            {rule: 'fast', long_span: 60, short_span: 5, per_mille: 144},
            {rule: 'slow', long_span: 360, short_span: 30, per_mille: 60}
        ], recursive := true)
    FROM (SELECT unnest(generate_series(min(minute), max(minute), INTERVAL 1 MINUTE)) AS minute FROM used)
    LEFT JOIN used USING (minute)
    GROUP BY minute
),
firing AS (
    SELECT *, 100 * sum(errors) OVER long_frame / sum(requests) OVER long_frame AS burn_rate
    FROM minutes
    WINDOW long_frame AS (PARTITION BY rule ORDER BY minute ROWS long_span - 1 PRECEDING),
        short_frame AS (PARTITION BY rule ORDER BY minute ROWS short_span - 1 PRECEDING)
    QUALIFY sum(errors) OVER short_frame > 0
        AND 1000 * sum(errors) OVER long_frame >= per_mille * sum(requests) OVER long_frame
        AND 1000 * sum(errors) OVER short_frame >= per_mille * sum(requests) OVER short_frame
)
SELECT rule, min(minute) AS burn_start, max(minute) + INTERVAL 1 MINUTE AS burn_end,
    sum(errors)::BIGINT AS server_error_count, max(burn_rate) AS peak_burn_rate
FROM (SELECT *, minute - to_minutes(row_number() OVER (PARTITION BY rule ORDER BY minute)) AS stretch FROM firing)
GROUP BY rule, stretch
