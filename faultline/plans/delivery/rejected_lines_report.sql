SELECT broker_ts::DATE AS arrival_day,
    CASE WHEN line IS NULL THEN 'null_payload'
         WHEN regexp_full_match(line, ' *') THEN 'blank'
         WHEN is_combined AND log_ts IS NOT NULL THEN 'parsed'
         WHEN is_combined THEN 'bad_time'
         WHEN regexp_full_match(line, '[0-9]+(\.[0-9]+){3} - - \[[^\]]+\] "\w+ \S+ HTTP/[0-9.]+" [0-9]{3}') THEN 'short'
         WHEN is_marker THEN 'unparsed_marker'
         ELSE 'other' END AS outcome,
    count(*) AS row_count, sum(copies)::BIGINT AS line_count,
    sum(if(try_cast(regexp_extract(line, '"GET [^\r\n]* HTTP/1\.1" ([0-9]{3})', 1) AS INTEGER) >= 400, copies, 0))::BIGINT
        AS get_error_count
FROM parsed_lines
WHERE feed = 'topic' AND is_unwrapped
GROUP BY ALL
