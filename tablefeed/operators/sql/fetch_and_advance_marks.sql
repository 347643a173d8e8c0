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
), positions AS (
    SELECT reader_id, feed_id, source_partition, mark_offset FROM followed UNION SELECT * FROM marks
), fetched AS (
    SELECT reader_id, feed_id, source_partition, row_offset
    FROM followed LEFT JOIN feeds USING (feed_id) WHERE row_offset > mark_offset
    QUALIFY row_number() OVER (PARTITION BY reader_id, feed_id, source_partition ORDER BY row_offset)
        <= if(rows_per_partition > 0, rows_per_partition, 5)
)
SELECT reader_id, feed_id, source_partition, mark_offset AS old_mark,
       coalesce(max(row_offset), mark_offset) AS new_mark, count(row_offset) AS fetched_count
FROM positions LEFT JOIN fetched USING (reader_id, feed_id, source_partition)
GROUP BY reader_id, feed_id, source_partition, mark_offset
