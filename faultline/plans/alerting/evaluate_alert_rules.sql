WITH active AS MATERIALIZED (
    SELECT * FROM alert_rules
    WHERE is_enabled AND keyed_by IN ('url', 'ip', 'url_ip') AND window_seconds > 0 AND threshold >= 0
)
SELECT rule_id, to_timestamp(floor(second / window_seconds) * window_seconds) AS window_start,
    if(keyed_by = 'ip', NULL, url) AS url, if(keyed_by = 'url', NULL, ip) AS ip, count(*) AS error_count
FROM requests JOIN active
    ON starts_with(url, coalesce(url_prefix, '')) AND if(status_codes IS NULL, status >= 400, list_contains(status_codes, status))
WHERE second IS NOT NULL AND requests.ip IS NOT NULL AND status IS NOT NULL
GROUP BY 1, 2, 3, 4, threshold
HAVING error_count > threshold
