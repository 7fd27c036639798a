WITH RECURSIVE used AS MATERIALIZED (
    SELECT ip, path, status >= 400 AS is_error FROM requests WHERE ip IS NOT NULL AND url IS NOT NULL AND status IS NOT NULL
),
subjects AS MATERIALIZED (
    SELECT dimension, subject, count(*) AS request_count, count(*) FILTER (is_error) AS error_count
    FROM (SELECT unnest(['ip', 'path']) AS dimension, unnest([ip, path]) AS subject, is_error FROM used)
    GROUP BY ALL
),
rates AS (
    SELECT 0 AS step, dimension, subject, 0.2::DOUBLE AS rate FROM subjects
    UNION ALL
    SELECT step + 1, dimension, subject, sum(charge) / request_count
    FROM (
        SELECT c.step, unnest(['ip', 'path']) AS dimension, unnest([ip, path]) AS subject,
            unnest([c.rate, p.rate]) / (c.rate + p.rate - c.rate * p.rate) AS charge
        FROM used
        JOIN rates c ON c.dimension = 'ip' AND c.subject = ip
        JOIN rates p ON p.dimension = 'path' AND p.subject = path
        WHERE is_error
    )
    JOIN subjects USING (dimension, subject)
    WHERE step < 20
    GROUP BY step, dimension, subject, request_count
)
SELECT dimension, subject, request_count, error_count, coalesce(rate, 0) AS own_rate
FROM subjects LEFT JOIN (SELECT * FROM rates WHERE step = 20) USING (dimension, subject)
