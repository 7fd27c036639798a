WITH RECURSIVE used AS (SELECT * FROM requests WHERE ip IS NOT NULL AND url IS NOT NULL AND status IS NOT NULL),
probers AS (
    SELECT ip FROM used GROUP BY ip
    HAVING count(DISTINCT path) FILTER (status = 404) >= 5 AND 2 * count(*) FILTER (status = 404) >= count(*)
),
telling AS (
    SELECT * FROM (SELECT DISTINCT ip, path FROM used JOIN probers USING (ip) WHERE status = 404)
    QUALIFY count(*) OVER (PARTITION BY path) BETWEEN 2 AND 10
),
links AS (SELECT DISTINCT a.ip, b.ip AS other FROM telling AS a JOIN telling AS b USING (path)),
reached AS (
    SELECT ip, ip AS member FROM probers
    UNION
    SELECT reached.ip, other FROM reached JOIN links ON links.ip = member
)
SELECT ip, min(member) AS campaign, count(*) AS campaign_size FROM reached GROUP BY ip
