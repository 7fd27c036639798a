SELECT feed, line_id, f.client, nullif(f.user_name, '-') AS user_name,
    if(regexp_full_match(f.time, '[0-9]{2}/[A-Z][a-z]{2}/[0-9]{4}(:[0-9]{2}){3} [+-][0-9]{4}'),
       try_strptime(f.time, '%d/%b/%Y:%H:%M:%S %z'), NULL) AS log_ts,
    f.method, f.url, try_cast(f.status AS INTEGER) AS status, copies
FROM (
    SELECT *, regexp_extract(line, '^ *(\S+) - (\S+) \[([^\]]+)\] "(\w+) (\S+) HTTP/[0-9.]+" ([0-9]{3})(?: |$)',
                             ['client', 'user_name', 'time', 'method', 'url', 'status']) AS f
    FROM unwrapped_lines
    WHERE feed <> 'topic'
)
WHERE f.client <> ''
