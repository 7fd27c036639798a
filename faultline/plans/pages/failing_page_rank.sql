WITH RECURSIVE used AS (SELECT * FROM requests WHERE url IS NOT NULL AND status IS NOT NULL),
nodes AS (SELECT path, count(*) FILTER (status >= 400) / count(*) AS error_rate FROM used GROUP BY path),
size AS (SELECT count(*) AS n FROM nodes),
edges AS (
    SELECT split_part(substr(referrer, length('https://shop.example/')), '?', 1) AS source, path AS target,
        count(*) / sum(count(*)) OVER (PARTITION BY source) AS share
    FROM used
    WHERE starts_with(referrer, 'https://shop.example/') AND source <> path AND source IN (SELECT path FROM nodes)
    GROUP BY source, path
),
scores AS (
    SELECT 0 AS step, path, 1 / (SELECT n FROM size) AS score FROM nodes
    UNION ALL
    SELECT step + 1, path, (0.15 + 0.85 * dangling) / (SELECT n FROM size) + 0.85 * coalesce(received, 0)
    FROM (
        SELECT *, coalesce(sum(score) FILTER (path NOT IN (SELECT source FROM edges)) OVER (), 0) AS dangling FROM scores
    )
    LEFT JOIN (
        SELECT target AS path, sum(score * share) AS received FROM scores JOIN edges ON source = scores.path GROUP BY target
    ) USING (path)
    WHERE step < 20
)
SELECT path, score, error_rate, score * error_rate AS impact FROM scores JOIN nodes USING (path) WHERE step = 20
