WITH RECURSIVE addresses AS (
    SELECT ((o[1] * 256 + o[2]) * 256 + o[3]) * 256 + o[4] AS address, count(*) AS errors
    FROM (
        SELECT try_cast(string_split(ip, '.') AS BIGINT[]) AS o
        FROM http_requests
        WHERE status >= 400 AND regexp_full_match(ip, '[0-9]{1,3}(\.[0-9]{1,3}){3}')
    )
    WHERE list_max(o) <= 255
    GROUP BY ALL
),
total AS (SELECT sum(errors) AS errors FROM addresses),
prefixes AS (
    SELECT 32 AS length, address AS network, errors AS own_errors, errors AS total_errors FROM addresses
    UNION ALL
    SELECT length - 1, network >> (33 - length) << (33 - length),
        sum(if(100 * own_errors >= (SELECT errors FROM total), 0, own_errors))::BIGINT, sum(total_errors)::BIGINT
    FROM prefixes
    WHERE length > 0
    GROUP BY 1, 2
)
SELECT format('{}.{}.{}.{}/{}', network >> 24, network >> 16 & 255, network >> 8 & 255, network & 255, length) AS cidr,
    own_errors, total_errors
FROM prefixes
WHERE 100 * own_errors >= (SELECT errors FROM total)
