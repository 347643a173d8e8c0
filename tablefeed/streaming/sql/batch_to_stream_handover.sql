WITH records AS (SELECT DISTINCT * FROM feed_records), marks AS (
    SELECT feed_id, source_partition, max(row_offset) AS mark_offset
    FROM records WHERE appended_at < TIMESTAMPTZ '2025-03-10 00:00:00+00' GROUP BY ALL
)
SELECT feed_id, source_partition, row_offset, string_value,
       if(row_offset <= mark_offset, 'batch', 'stream') AS loaded_by
FROM records LEFT JOIN marks USING (feed_id, source_partition)
