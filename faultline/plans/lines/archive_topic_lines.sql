SELECT broker_ts::DATE AS arrival_day,
    regexp_replace(regexp_replace(line, '[\r\n]+$', ''), '[\r\n]', ' ', 'g') AS line, count(*) AS copies
FROM topic_lines
WHERE payload IS NOT NULL
GROUP BY 1, 2
