WITH records AS (SELECT DISTINCT * FROM feed_records), marks AS (
    SELECT reader_id, feed_id, source_partition, row_offset AS saved_offset FROM saved_marks
    QUALIFY row_number() OVER (
        PARTITION BY reader_id, feed_id, source_partition ORDER BY saved_at DESC, row_offset DESC
    ) = 1
), trims AS (
    SELECT feed_id, source_partition, if(count(saved_offset) = count(*), min(saved_offset), NULL) AS trim_offset
    FROM (SELECT DISTINCT feed_id, source_partition FROM records)
    JOIN (SELECT DISTINCT reader_id, feed_id FROM marks) USING (feed_id)
    LEFT JOIN marks USING (reader_id, feed_id, source_partition)
    GROUP BY feed_id, source_partition
)
SELECT feed_id, source_partition, trim_offset, count(*) FILTER (row_offset <= trim_offset) AS removed_count,
       count(*) FILTER (trim_offset IS NULL OR row_offset > trim_offset) AS kept_count
FROM records LEFT JOIN trims USING (feed_id, source_partition) GROUP BY ALL
