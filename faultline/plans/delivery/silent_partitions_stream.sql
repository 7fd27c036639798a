SELECT partition_id, broker_ts AS silent_from, lead(broker_ts) OVER (PARTITION BY partition_id ORDER BY broker_ts) AS resumed_ts
FROM (SELECT DISTINCT partition_id, broker_ts FROM topic_messages)
QUALIFY coalesce(resumed_ts, max(broker_ts) OVER ()) > broker_ts + INTERVAL 900 SECOND
