WITH probes AS (
    SELECT ip, path, count(*) OVER (PARTITION BY ip) AS size
    FROM (SELECT DISTINCT ip, path FROM requests WHERE status = 404 AND ip IS NOT NULL AND url IS NOT NULL)
    QUALIFY size >= 10
)
SELECT a.ip AS ip_a, b.ip AS ip_b, count(*) AS shared_paths, count(*) / (a.size + b.size - count(*)) AS similarity
FROM probes AS a JOIN probes AS b ON a.path = b.path AND a.ip < b.ip
GROUP BY a.ip, b.ip, a.size, b.size
HAVING similarity >= 0.5
