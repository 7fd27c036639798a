WITH seconds AS (
    SELECT ip, second, count(DISTINCT request_id) AS wanted FROM requests WHERE ip IS NOT NULL AND second IS NOT NULL GROUP BY ALL
),
-- The fold's state: the allowance left, the last second seen, refusals, and their first and last second.
folded AS (
    SELECT ip, sum(wanted)::BIGINT AS request_count, list_reduce(
        list([second, wanted] ORDER BY second),
        lambda state, next: list_transform([least(10, state[1] + 2 * (next[1] - state[2])) - next[2]], lambda spare: [
            greatest(spare, 0), next[1], state[3] + greatest(-spare, 0),
            coalesce(state[4], if(spare < 0, next[1], NULL)), if(spare < 0, next[1], state[5])
        ])[1],
        [10, min(second), 0, NULL, NULL]::BIGINT[]) AS outcome
    FROM seconds
    GROUP BY ip
)
SELECT ip, request_count, outcome[3] AS refused_count, to_timestamp(outcome[4]) AS first_refused_ts,
    to_timestamp(outcome[5]) AS last_refused_ts
FROM folded
WHERE outcome[3] > 0
