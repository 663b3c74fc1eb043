-- One row per coin object and source field: the value's JSON type, its text and its number.
SELECT
    *,
    CASE
        WHEN sent_type = 'BOOLEAN' THEN (content = 'true')::DOUBLE
        WHEN regexp_full_match(content, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN trim(content)::DOUBLE
    END AS number
FROM (
    SELECT
        response_id, fetched_at, place, field, kind,
        json_type(json_extract(record, field)) AS sent_type,
        json_extract_string(record, field) AS content
    FROM (
        SELECT *, unnest(objects) AS record, generate_subscripts(objects, 1) AS place
        FROM ${listing_arrays}
    ), ${source_fields}
)
