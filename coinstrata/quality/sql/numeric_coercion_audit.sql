-- How the values of each numeric field are read.
SELECT
    field,
    count(place) FILTER (coalesce(sent_type, 'NULL') = 'NULL') AS missing_count,
    count(place) FILTER (sent_type IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS number_count,
    count(place) FILTER (sent_type = 'BOOLEAN') AS boolean_count,
    count(number) FILTER (sent_type = 'VARCHAR') AS text_count,
    count(place) FILTER (sent_type <> 'NULL' AND number IS NULL) AS lost_count,
    count(place) FILTER (kind = 'integer' AND number <> floor(number)) AS rounded_count
FROM ${source_fields}
LEFT JOIN ${listing_values} USING (field, kind)
WHERE kind <> 'text'
GROUP BY field
