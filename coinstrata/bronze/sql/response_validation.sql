-- The verdict on each response.
WITH per_field AS (
    SELECT
        response_id,
        field,
        count(sent_type) = 0 AS missing,
        bool_or(kind = 'integer' AND abs(number) >= 2 ** 63) AS overflows
    FROM ${listing_values}
    GROUP BY response_id, field
),
faults AS (
    SELECT
        response_id,
        string_agg(field, ',' ORDER BY field) FILTER (missing) AS missing_fields,
        bool_or(overflows) AS overflows
    FROM per_field
    GROUP BY response_id
)
SELECT
    response_id,
    CASE
        WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
        WHEN body IS NULL OR NOT json_valid(body) THEN 'not_json'
        WHEN objects IS NULL THEN 'not_a_list'
        WHEN len(objects) = 0 THEN 'empty'
        WHEN missing_fields IS NOT NULL THEN 'missing_field'
        WHEN overflows THEN 'integer_overflow'
        ELSE 'ok'
    END AS verdict,
    len(objects) AS record_count,
    missing_fields
FROM api_responses
LEFT JOIN ${listing_arrays} USING (response_id)
LEFT JOIN faults USING (response_id)
