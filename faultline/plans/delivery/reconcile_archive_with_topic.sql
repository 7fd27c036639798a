SELECT line, coalesce(archive.lines, 0) AS archive_count, coalesce(topic.lines, 0) AS topic_count,
    CASE WHEN topic_count = 0 THEN 'archive_only' WHEN archive_count = 0 THEN 'topic_only' ELSE 'count_differs' END AS verdict
FROM (SELECT line, count(*) AS lines FROM archived_lines GROUP BY line) AS archive
FULL JOIN (
    SELECT regexp_replace(line, '[\r\n]+$', '') AS line, count(DISTINCT (partition_id, msg_offset)) AS lines
    FROM topic_lines
    WHERE payload IS NOT NULL
    GROUP BY 1
) AS topic USING (line)
WHERE archive_count <> topic_count
