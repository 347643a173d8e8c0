WITH offsets AS (
    SELECT DISTINCT feed_id, source_partition, row_offset, coalesce(start_offset, 0) AS base
    FROM feed_records LEFT JOIN feeds USING (feed_id)
), ranked AS (
    SELECT *, count(*) FILTER (row_offset > base) OVER in_order AS place
    FROM offsets WINDOW in_order AS (PARTITION BY feed_id, source_partition ORDER BY row_offset)
)
SELECT feed_id, source_partition, max(row_offset) AS high_offset,
       base + count(*) FILTER (row_offset > base AND row_offset = base + place) AS safe_offset,
       count(*) FILTER (row_offset > base + place) AS waiting_records
FROM ranked GROUP BY feed_id, source_partition, base
