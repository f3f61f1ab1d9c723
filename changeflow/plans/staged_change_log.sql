-- The staged change log of landed_changes, stated in DuckDB SQL.
-- Rows whose attributes are not JSON, whose stamp is no valid time, or whose
-- ids or start date do not cast are left out (they go to the quarantine).
WITH a AS (
    SELECT
        *,
        CASE WHEN json_valid(user_attributes) THEN user_attributes::JSON END AS j,
        try_strptime(processing_timestamp, '%Y-%m-%d %H:%M:%S') AS ts
    FROM landed_changes
), v AS (
    SELECT
        *,
        j -> '$."partner_id"' AS pj,
        j -> '$."program_id"' AS gj,
        j -> '$."program_start_date"' AS dj,
        j ->> '$."client_name"' AS client_name
    FROM a
), t AS (
    SELECT
        *,
        CASE
            WHEN json_type(pj) IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(pj::VARCHAR AS INTEGER)
            WHEN json_type(pj) = 'VARCHAR' AND regexp_full_match(pj ->> '$', '[0-9]+') THEN TRY_CAST(pj ->> '$' AS INTEGER)
        END AS partner_id,
        CASE
            WHEN json_type(gj) IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(gj::VARCHAR AS INTEGER)
            WHEN json_type(gj) = 'VARCHAR' AND regexp_full_match(gj ->> '$', '[0-9]+') THEN TRY_CAST(gj ->> '$' AS INTEGER)
        END AS program_id,
        CASE
            WHEN json_type(dj) = 'VARCHAR' AND regexp_full_match(dj ->> '$', '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN TRY_CAST(try_strptime(dj ->> '$', '%Y-%m-%d') AS DATE)
        END AS program_start_date
    FROM v
)
SELECT
    upper(md5(concat_ws('|', user_id, processing_timestamp))) AS user_cdc_id,
    user_id,
    cdc_type AS event_type,
    partner_id,
    program_id,
    program_start_date,
    client_name,
    object_key AS file_path,
    ts AS updated_at
FROM t
WHERE (user_attributes IS NULL OR j IS NOT NULL)
  AND ts IS NOT NULL
  AND (pj IS NULL OR json_type(pj) = 'NULL' OR partner_id IS NOT NULL)
  AND (gj IS NULL OR json_type(gj) = 'NULL' OR program_id IS NOT NULL)
  AND (dj IS NULL OR json_type(dj) = 'NULL' OR program_start_date IS NOT NULL)
