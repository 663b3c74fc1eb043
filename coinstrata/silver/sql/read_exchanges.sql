-- Every raw exchange row with its date and time read, and whether it is valid.
SELECT
    *,
    CASE WHEN regexp_full_match(snapshot_date, '\d{4}-\d{1,2}-\d{1,2}')
        THEN try_cast(snapshot_date AS DATE) END AS dt,
    CASE WHEN regexp_full_match(
            extracted_at, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?')
        THEN try_cast(extracted_at AS TIMESTAMPTZ) END AS run_at,
    exchange_id IS NOT NULL AND trade_volume_24h_btc > 0 AND dt IS NOT NULL AS is_valid
FROM bronze_exchanges
