-- The successful responses whose body is a JSON array of objects, with those objects.
SELECT * FROM (
    SELECT
        response_id,
        fetched_at,
        CASE WHEN json_type(try_cast(body AS JSON)) = 'ARRAY'
            THEN json_extract(body, '$$[*]') END AS objects
    FROM api_responses
    WHERE http_status = 200
)
WHERE len(list_filter(objects, lambda element: json_type(element) <> 'OBJECT')) = 0
