SELECT count(*) AS error_count
FROM socket_lines
WHERE try_cast(regexp_extract(line, '"GET .* HTTP/1\.1" ([0-9]{3})', 1) AS INTEGER) >= 400
