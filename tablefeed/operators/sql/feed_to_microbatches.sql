WITH records AS (SELECT DISTINCT * FROM feed_records), placed AS (
    SELECT feed_id, source_partition, start_offset, coalesce(rows_per_partition, 5) AS step,
           (row_offset - start_offset - 1) // step AS epoch_id
    FROM records JOIN feeds USING (feed_id) WHERE row_offset > start_offset AND coalesce(rows_per_partition, 5) > 0
)
SELECT feed_id, epoch_id, start_offset + epoch_id * step AS range_start,
       start_offset + (epoch_id + 1) * step AS range_end,
       count(*) AS record_count, count(DISTINCT source_partition) AS partitions_with_rows
FROM placed GROUP BY ALL
