SELECT * FROM (
    SELECT page_id, request_skip, http_status,
        CASE
            WHEN http_status <> 200 THEN 'http_error'
            WHEN body IS NULL OR NOT json_valid(body) THEN 'invalid_json'
            WHEN json_type(body) <> 'OBJECT' OR coalesce(json_type(body, '$.results'), '') <> 'ARRAY' THEN 'no_results'
        END AS problem
    FROM api_pages
) WHERE problem IS NOT NULL
