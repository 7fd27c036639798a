SELECT line_id, copy_no::INTEGER AS copy_no, copies AS repeat_count,
    NOT (copy_no = copies AND copies > 1) AS kept_minus_one, line
FROM (SELECT *, unnest(generate_series(1, copies)) AS copy_no FROM unwrapped_lines WHERE feed = 'archive')
