WITH clients AS (
    SELECT ip, count(*) AS requests, count(*) FILTER (status >= 400) AS errors,
        if(regexp_full_match(ip, '[0-9]{1,3}(\.[0-9]{1,3}){3}'), try_cast(string_split(ip, '.') AS BIGINT[]), NULL) AS o,
        if(list_max(o) <= 255, ((o[1] * 256 + o[2]) * 256 + o[3]) * 256 + o[4], NULL) AS address
    FROM http_requests
    WHERE ip IS NOT NULL AND status IS NOT NULL
    GROUP BY ip
),
blocks AS (
    SELECT block_id, owner_name, o[5] AS length, 1::BIGINT << (32 - least(o[5], 32)) AS size,
        (((o[1] * 256 + o[2]) * 256 + o[3]) * 256 + o[4]) // size * size AS first_address
    FROM (
        SELECT *, try_cast(regexp_split_to_array(cidr, '[./]') AS BIGINT[]) AS o
        FROM address_blocks
        WHERE regexp_full_match(cidr, '[0-9]{1,3}(\.[0-9]{1,3}){3}/[0-9]{1,2}')
    )
    WHERE list_max(o) <= 255 AND o[5] <= 32
),
placed AS (
    SELECT *
    FROM clients LEFT JOIN blocks ON address >= first_address AND address < first_address + size
    QUALIFY row_number() OVER (PARTITION BY ip ORDER BY length DESC, block_id) = 1
)
SELECT block_id, owner_name, count(*) AS client_count, sum(requests)::BIGINT AS request_count,
    sum(errors)::BIGINT AS error_count, error_count / request_count AS error_rate
FROM placed
GROUP BY block_id, owner_name
