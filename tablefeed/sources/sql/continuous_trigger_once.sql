-- Leaves out run_no, which depends on the clock.
WITH busiest AS (
    SELECT count(DISTINCT source_partition) AS partitions, max(row_offset) AS start
    FROM feed_records GROUP BY feed_id ORDER BY count(*) DESC, feed_id LIMIT 1
), positions AS (
    SELECT *, unnest(range(start + 1, start + 10 + 1)) AS row_offset
    FROM (SELECT start, unnest(range(1, partitions + 1))::INT AS source_partition FROM busiest)
)
SELECT source_partition, row_offset,
       printf('Partition: %d || Row %d in range of %d and %d', source_partition, row_offset, start, start + 10)
           AS string_value
FROM positions
