WITH unwrapped AS (
    SELECT if(marker.n <> '', marker.prefix || ' ' || marker.body, combined_line) AS line,
        coalesce(nullif(try_cast(marker.n AS INTEGER), 0), 1) AS copies
    FROM (
        SELECT *, regexp_extract(combined_line, '^(.+) message repeated ([0-9]+) times: \[ (.+)\]',
                                 ['prefix', 'n', 'body']) AS marker
        FROM rendered_requests
    )
),
consumed AS (
    SELECT copies, regexp_extract(line,
        '^([0-9]+(?:\.[0-9]+){3}) - - \[([^\]]+)\] "\w+ (\S+) HTTP/[0-9.]+" ([0-9]{3}) \S+ "[^"]*" "[^"]*"',
        ['ip', 'time', 'url', 'status']) AS f
    FROM unwrapped
)
SELECT time_bucket(INTERVAL 5 SECOND, try_strptime(f.time, '%d/%b/%Y:%H:%M:%S %z')) AS window_start,
    f.url, f.ip, sum(copies)::BIGINT AS error_count
FROM consumed
WHERE try_cast(f.status AS INTEGER) >= 400 AND window_start IS NOT NULL
GROUP BY ALL
HAVING error_count > 1
