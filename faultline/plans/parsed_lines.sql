-- Named subqueries that the jobs' SQL files share (DuckDB, session time zone UTC).
-- They read lines with one regular expression per format, unlike the Spark code, which cuts at delimiters.
WITH
topic_lines AS (
    -- Invalid UTF-8 is cut into whole characters and broken pieces; each piece becomes U+FFFD (EFBFBD).
    SELECT *, coalesce(try(decode(payload)), decode(unhex(array_to_string(list_transform(
        regexp_extract_all(hex(payload),
            '(?:C[2-9A-F]|D.)(?:[89AB].)?'
            || '|(?:E0[AB].|ED[89].|E[1-9ABCEF][89AB].)(?:[89AB].)?'
            || '|(?:F0[9AB].|F48.|F[123][89AB].)(?:[89AB].){0,2}'
            || '|..'),
        lambda piece: if(try(decode(unhex(piece))) IS NULL, 'EFBFBD', piece)), '')))) AS line
    FROM topic_messages
),
raw_lines AS NOT MATERIALIZED (
    SELECT 'topic' AS feed, partition_id, msg_offset, broker_ts, line FROM topic_lines
    UNION ALL BY NAME SELECT 'archive' AS feed, line_id, line FROM archived_lines
    UNION ALL BY NAME SELECT 'socket' AS feed, line_id, line FROM socket_lines
),
unwrapped_lines AS NOT MATERIALIZED (
    SELECT * EXCLUDE (line, marker),
        coalesce(marker.n <> '', false) AS is_marker,
        if(marker.n <> '', marker.prefix || ' ' || marker.body, line) AS line,
        coalesce(nullif(try_cast(marker.n AS INTEGER), 0), 1) AS copies
    FROM (
        SELECT *, regexp_extract(line, '^([^\r\n]+) message repeated ([0-9]+) times: \[ ([^\r\n]+)\]',
                                 ['prefix', 'n', 'body']) AS marker
        FROM raw_lines
    )
),
-- Lines as they stand (is_unwrapped false) and unwrapped, with their fields if they are combined lines.
parsed_lines AS NOT MATERIALIZED (
    SELECT * EXCLUDE (f),
        coalesce(f.ip <> '', false) AS is_combined,
        f.ip, f.method, f.url, f.http_version, f.referrer, f.user_agent,
        try_cast(f.status AS INTEGER) AS status,
        if(regexp_full_match(f.size, '[0-9]{1,18}'), try_cast(f.size AS BIGINT), NULL) AS size_bytes,
        if(regexp_full_match(f.time, '[0-9]{2}/[A-Z][a-z]{2}/[0-9]{4}(:[0-9]{2}){3} [+-][0-9]{4}'),
           try_strptime(f.time, '%d/%b/%Y:%H:%M:%S %z'), NULL) AS log_ts
    FROM (
        SELECT *, regexp_extract(line,
            '^([0-9]+(?:\.[0-9]+){3}) - - \[([^\]]+)\] "(\w+) (\S+) HTTP/([0-9.]+)" ([0-9]{3}) (\S+) "([^"]*)" "([^"]*)"',
            ['ip', 'time', 'method', 'url', 'http_version', 'status', 'size', 'referrer', 'user_agent']) AS f
        FROM (
            SELECT *, true AS is_unwrapped FROM unwrapped_lines
            UNION ALL BY NAME SELECT *, false AS is_unwrapped FROM raw_lines
        )
    )
),
topic_requests AS NOT MATERIALIZED (
    SELECT * FROM parsed_lines WHERE feed = 'topic' AND is_unwrapped AND is_combined
),
archive_requests AS NOT MATERIALIZED (
    SELECT * FROM parsed_lines WHERE feed = 'archive' AND is_unwrapped AND is_combined
),
alert_lines AS (
    SELECT line_id, try_strptime(f.time, '%Y-%m-%d %H:%M:%S')::TIMESTAMPTZ AS window_start, f.url, f.ip,
        try_cast(f.count AS BIGINT) AS error_count
    FROM (
        SELECT line_id, regexp_extract(line,
            '^\[([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})\] '
            || 'ALERTE: ([0-9]{1,18}) erreurs pour (\S+) par ([0-9]+(?:\.[0-9]+){3})$',
            ['time', 'count', 'url', 'ip']) AS f
        FROM past_alert_lines
    )
    WHERE window_start IS NOT NULL
),
-- The request table with its path, day and whole second.
requests AS NOT MATERIALIZED (
    SELECT *, split_part(url, '?', 1) AS path, log_ts::DATE AS log_day, floor(epoch(log_ts))::BIGINT AS second
    FROM http_requests
),
-- The requests that can be written as lines, in both formats.
rendered_requests AS NOT MATERIALIZED (
    SELECT request_id, short_line,
        short_line || regexp_replace(
            ' ' || coalesce(size_bytes::VARCHAR, '-') || ' "' || coalesce(referrer, '-') || '" "'
            || coalesce(user_agent, '-') || '"', '[\r\n]', ' ', 'g') AS combined_line
    FROM (
        SELECT *, regexp_replace(
            ip || ' - - [' || strftime(log_ts, '%d/%b/%Y:%H:%M:%S') || ' +0000] "' || method || ' ' || url
            || ' HTTP/' || coalesce(http_version, '1.1') || '" ' || status, '[\r\n]', ' ', 'g') AS short_line
        FROM http_requests
    )
    WHERE short_line IS NOT NULL
)
