WITH marked AS (
    SELECT *, line = lag(line) OVER (PARTITION BY file_name ORDER BY line_id)
        AND NOT contains(line, 'message repeated')
        AND regexp_matches(line,
            '^[0-9]+(\.[0-9]+){3} - - \[[^\]]+\] "\w+ \S+ HTTP/[0-9.]+" [0-9]{3}($| \S+ "[^"]*" "[^"]*")') AS continues
    FROM archived_lines
),
numbered AS (
    SELECT *, sum(if(continues, 0, 1)) OVER (PARTITION BY file_name ORDER BY line_id) AS run FROM marked
)
SELECT min(line_id) AS first_line_id, file_name, count(*) AS run_length,
    if(run_length = 1, line, left(line, strpos(line, ']')) || ' message repeated ' || run_length || ' times: [ '
        || substr(line, strpos(line, ']') + 2) || ']') AS line
FROM numbered
GROUP BY file_name, run, numbered.line
