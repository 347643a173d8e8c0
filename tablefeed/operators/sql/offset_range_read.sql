WITH records AS (SELECT DISTINCT * FROM feed_records), ranges AS (
    SELECT replay_id, feed_id, coalesce(start_offset, 0) AS range_start,
           coalesce(end_offset, range_start + 5) AS range_end
    FROM replay_requests
)
SELECT replay_id, source_partition, row_offset, feed_id, record_key, string_value
FROM ranges JOIN records USING (feed_id) WHERE row_offset > range_start AND row_offset <= range_end
