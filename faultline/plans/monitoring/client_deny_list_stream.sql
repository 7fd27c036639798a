WITH RECURSIVE used AS MATERIALIZED (
    SELECT DISTINCT partition_id, msg_offset, floor(epoch(broker_ts))::BIGINT AS second, ip, status, copies
    FROM topic_requests
),
-- An error counts for its own second and the four after it.
counted AS MATERIALIZED (
    SELECT ip, second, copies, second + unnest(range(5)) AS judged FROM used WHERE status >= 400
),
bans AS (
    SELECT ip, 0 AS ban_no, min(second) AS first_second, min(second) AS end_second FROM counted GROUP BY ip
    UNION ALL
    SELECT ip, ban_no + 1, min(judged) + 1, min(judged) + 1 + least(600 * pow(2, ban_no), 86400)::BIGINT
    FROM (
        SELECT ip, ban_no, judged FROM bans JOIN counted USING (ip)
        WHERE second >= end_second
        GROUP BY ALL
        HAVING sum(copies) > 5
    )
    GROUP BY ip, ban_no
)
SELECT bans.ip, ban_no, to_timestamp(first_second) AS ban_start, to_timestamp(end_second) AS ban_end,
    sum(if(status >= 400, copies, 0))::BIGINT AS blocked_errors, sum(if(status < 400, copies, 0))::BIGINT AS blocked_ok
FROM bans LEFT JOIN used ON used.ip = bans.ip AND second >= first_second AND second < end_second
WHERE ban_no > 0
GROUP BY ALL
