WITH lengths AS (SELECT unnest([5, 10, 60, 300]) AS window_seconds),
settings AS (SELECT window_seconds, unnest([1, 2, 5, 10, 20]) AS threshold FROM lengths),
counts AS (
    SELECT window_seconds, floor(second / window_seconds) AS slot, url, ip, count(*) AS errors
    FROM (SELECT *, unnest([5, 10, 60, 300]) AS window_seconds FROM requests)
    WHERE status >= 400 AND second IS NOT NULL AND url IS NOT NULL AND ip IS NOT NULL
    GROUP BY ALL
)
SELECT settings.window_seconds, threshold, count(errors) AS alert_count, count(DISTINCT ip) AS client_count,
    coalesce(sum(errors), 0)::BIGINT AS covered_errors
FROM settings LEFT JOIN counts ON counts.window_seconds = settings.window_seconds AND errors > threshold
GROUP BY ALL
