WITH records AS (SELECT DISTINCT * FROM feed_records), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY feed_id ORDER BY appended_at, source_partition, row_offset) - 1 AS place
    FROM records
)
SELECT feed_id, source_partition, row_offset, (place % 5 + 1)::INT AS new_partition, place // 5 + 1 AS new_offset
FROM numbered
