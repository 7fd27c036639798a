WITH attempts AS (SELECT DISTINCT * FROM requests WHERE method = 'POST' AND path = '/signin')
SELECT success.request_id, success.ip, success.log_ts, count(*) AS denied_count, min(denial.log_ts) AS first_denied_ts
FROM attempts AS success JOIN attempts AS denial
    ON denial.ip = success.ip AND denial.log_ts BETWEEN success.log_ts - INTERVAL 600 SECOND AND success.log_ts
WHERE success.status BETWEEN 200 AND 399 AND denial.status IN (401, 403)
GROUP BY ALL
HAVING denied_count >= 5
