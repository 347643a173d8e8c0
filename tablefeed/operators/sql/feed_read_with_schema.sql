WITH documents AS (
    SELECT DISTINCT feed_id, source_partition, row_offset,
           CASE WHEN json_valid(string_value) THEN string_value END AS body
    FROM feed_records
), judged AS (
    SELECT *, coalesce(
        json_type(body) = 'OBJECT'
        AND coalesce(json_type(body, '$.metric'), 'NULL') IN ('VARCHAR', 'NULL')
        AND coalesce(json_type(body, '$.reading'), 'NULL') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')
        AND coalesce(json_type(body, '$.note'), 'NULL') IN ('VARCHAR', 'NULL'), false) AS is_valid
    FROM documents
)
SELECT feed_id, source_partition, row_offset, is_valid,
       CASE WHEN is_valid THEN body ->> '$.metric' END AS metric,
       CASE WHEN is_valid THEN try_cast(body ->> '$.reading' AS DOUBLE) END AS reading,
       CASE WHEN is_valid THEN body ->> '$.note' END AS note
FROM judged
