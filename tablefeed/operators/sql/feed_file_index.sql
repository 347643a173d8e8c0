WITH records AS (
    SELECT DISTINCT feed_id, source_partition, row_offset, (appended_at AT TIME ZONE 'UTC')::DATE AS day,
        strlen(string_value) AS bytes
    FROM feed_records
), entries AS (
    SELECT feed_id, source_partition, day, min(row_offset) AS low, max(row_offset) AS high FROM records GROUP BY ALL
), marks AS (
    SELECT reader_id AS read_id, feed_id, source_partition, max_by(row_offset, (saved_at, row_offset)) AS mark
    FROM saved_marks GROUP BY ALL
), reads AS (
    SELECT 'range' AS read_kind, replay_id AS read_id, feed_id, coalesce(start_offset, 0) AS start,
        coalesce(end_offset, start::HUGEINT + 5) AS range_end
    FROM replay_requests
    UNION ALL
    SELECT DISTINCT 'marks', read_id, feed_id, coalesce(start_offset, 0), 9223372036854775807
    FROM marks LEFT JOIN feeds USING (feed_id)
), ranges AS (
    SELECT *, if(read_kind = 'marks', coalesce(mark, start), start) AS range_start
    FROM reads
    JOIN (SELECT DISTINCT feed_id, source_partition FROM entries) USING (feed_id)
    LEFT JOIN marks USING (read_id, feed_id, source_partition)
), served AS (
    SELECT read_kind, read_id, feed_id, count(*) AS record_count, sum(bytes)::BIGINT AS value_bytes
    FROM ranges JOIN records USING (feed_id, source_partition)
    WHERE row_offset > range_start AND row_offset <= range_end
    GROUP BY ALL
), named AS (
    -- A feed has one file a day, until it is so busy that its partitions get their own.
    SELECT read_kind, read_id, feed_id, count(*) AS entry_count, count(DISTINCT day) AS file_count
    FROM ranges JOIN entries USING (feed_id, source_partition)
    WHERE range_start < range_end AND high > range_start AND low <= range_end
    GROUP BY ALL
)
SELECT read_kind, read_id, feed_id, coalesce(record_count, 0) AS record_count, coalesce(value_bytes, 0) AS value_bytes,
    coalesce(entry_count, 0) AS entry_count, coalesce(file_count, 0) AS file_count
FROM reads LEFT JOIN served USING (read_kind, read_id, feed_id) LEFT JOIN named USING (read_kind, read_id, feed_id)
