WITH past AS (
    SELECT ip, count(DISTINCT (window_start, url)) AS alerts, list(url) AS urls, max(window_start) AS latest
    FROM alert_lines
    GROUP BY ip
),
present AS (
    SELECT ip, count(*) AS alerts, list(url) AS urls, min(window_start) AS earliest
    FROM (
        SELECT time_bucket(INTERVAL 5 SECOND, broker_ts) AS window_start, url, ip
        FROM topic_requests
        WHERE status >= 400
        GROUP BY ALL
        HAVING sum(copies) > 1
    )
    GROUP BY ip
)
SELECT ip, past.alerts AS past_alerts, present.alerts AS current_alerts,
    len(list_distinct(list_intersect(past.urls, present.urls))) AS shared_urls,
    latest AS last_past_alert, earliest AS first_current_alert
FROM past JOIN present USING (ip)
