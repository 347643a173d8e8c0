WITH seen AS (
    SELECT DISTINCT feed_id, source_partition, row_offset, string_value,
           CASE WHEN appended_at < TIMESTAMPTZ '2025-03-07 00:00:00+00' THEN 1
                WHEN appended_at < TIMESTAMPTZ '2025-03-12 00:00:00+00' THEN 2
                ELSE 3 END AS run_no
    FROM feed_records
), marks AS (
    SELECT feed_id, source_partition, max(row_offset) FILTER (run_no < 2) AS after_first,
           max(row_offset) FILTER (run_no < 3) AS after_second
    FROM seen GROUP BY feed_id, source_partition
)
SELECT seen.* FROM seen JOIN marks USING (feed_id, source_partition)
WHERE coalesce(row_offset > CASE run_no WHEN 2 THEN after_first WHEN 3 THEN after_second END, true)
