WITH records AS (SELECT DISTINCT * FROM feed_records), marks AS (
    SELECT reader_id, feed_id, source_partition, row_offset AS saved_offset FROM saved_marks
    QUALIFY row_number() OVER (
        PARTITION BY reader_id, feed_id, source_partition ORDER BY saved_at DESC, row_offset DESC
    ) = 1
), followed AS (
    SELECT reader_id, records.*, coalesce(saved_offset, start_offset, 0) AS mark_offset
    FROM (SELECT DISTINCT reader_id, feed_id FROM marks) AS readers
    JOIN records USING (feed_id)
    LEFT JOIN marks USING (reader_id, feed_id, source_partition)
    LEFT JOIN feeds USING (feed_id)
)
SELECT reader_id, feed_id, source_partition, row_offset, record_key, string_value
FROM followed WHERE row_offset > mark_offset
