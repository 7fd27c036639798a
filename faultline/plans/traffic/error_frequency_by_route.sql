SELECT array_to_string(list_transform(string_split(path, '/'),
        lambda segment: if(regexp_full_match(segment, '[0-9]+'), ':id', segment)), '/') AS route,
    count(DISTINCT url) AS url_count, count(*) AS request_count, count(*) FILTER (status >= 400) AS error_count,
    count(*) FILTER (status >= 500) AS server_error_count, error_count / request_count AS error_rate
FROM requests
WHERE url IS NOT NULL AND status IS NOT NULL
GROUP BY route
