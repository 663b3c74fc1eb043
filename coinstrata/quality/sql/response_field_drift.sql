-- The coin objects per day, field and JSON type.
WITH records AS (SELECT fetched_at, unnest(objects) AS record FROM ${listing_arrays}),
sent AS (
    SELECT fetched_at, field, json_type(json_extract(record, field)) AS sent_type
    FROM (SELECT *, unnest(json_keys(record)) AS field FROM records)
    UNION ALL
    SELECT fetched_at, field, 'ABSENT' FROM ${listing_values} WHERE sent_type IS NULL
)
SELECT
    timezone('UTC', fetched_at)::DATE AS fetch_date,
    field,
    CASE
        WHEN sent_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        WHEN sent_type = 'VARCHAR' THEN 'string'
        ELSE lower(sent_type)
    END AS json_type,
    count(*) AS record_count,
    field IN (SELECT field FROM ${source_fields}) AS is_required
FROM sent
GROUP BY 1, 2, 3
