SELECT feed_id,
       CASE WHEN partition_count IS NULL THEN 'unknown_feed'
            WHEN source_partition NOT BETWEEN 1 AND partition_count THEN 'bad_partition'
            WHEN row_offset <= start_offset THEN 'before_start'
            ELSE 'accepted' END AS verdict,
       count(DISTINCT (source_partition, row_offset)) AS record_count,
       count(*) - count(DISTINCT (source_partition, row_offset)) AS copies_dropped
FROM feed_records LEFT JOIN feeds USING (feed_id) GROUP BY ALL
