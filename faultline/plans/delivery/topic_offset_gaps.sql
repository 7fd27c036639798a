SELECT partition_id, msg_offset + 1 AS first_missing, lead(msg_offset) OVER in_order - 1 AS last_missing,
    last_missing - first_missing + 1 AS missing_count, broker_ts AS before_ts, lead(broker_ts) OVER in_order AS after_ts
FROM (SELECT DISTINCT partition_id, msg_offset, broker_ts FROM topic_messages)
WINDOW in_order AS (PARTITION BY partition_id ORDER BY msg_offset)
QUALIFY missing_count > 0
