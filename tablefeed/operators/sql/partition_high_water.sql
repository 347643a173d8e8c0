SELECT feed_id, source_partition, min(row_offset) AS low_offset, max(row_offset) AS high_offset,
       arg_max(appended_at, row_offset) AS high_appended_at, count(DISTINCT row_offset) AS record_count,
       count(*) - count(DISTINCT row_offset) AS copy_count
FROM feed_records GROUP BY feed_id, source_partition
