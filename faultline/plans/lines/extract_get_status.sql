SELECT line_id,
    coalesce(try_cast(regexp_extract(line, '"GET .* HTTP/1\.1" ([0-9]{3})', 1) AS INTEGER), 0) AS status,
    status >= 400 AS is_error
FROM socket_lines
