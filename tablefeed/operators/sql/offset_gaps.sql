WITH offsets AS (
    SELECT DISTINCT feed_id, source_partition, row_offset, start_offset
    FROM feed_records LEFT JOIN feeds USING (feed_id) WHERE start_offset IS NULL OR row_offset > start_offset
)
SELECT feed_id, source_partition,
       coalesce(lag(row_offset) OVER (PARTITION BY feed_id, source_partition ORDER BY row_offset), start_offset) + 1
           AS first_missing,
       row_offset - 1 AS last_missing, last_missing - first_missing + 1 AS missing_count
FROM offsets QUALIFY missing_count > 0
