WITH placed AS (
    SELECT *, min(row_offset) OVER own - 1 AS base, max(row_offset) OVER own AS high
    FROM (SELECT DISTINCT feed_id, source_partition, row_offset, record_key, string_value FROM feed_records)
    WINDOW own AS (PARTITION BY feed_id, source_partition)
), stepped AS (
    SELECT *, greatest(5, (high::HUGEINT - base + 3) // 4) AS step FROM placed
)
SELECT * EXCLUDE (base, high, step), ((row_offset::HUGEINT - base - 1) // step)::BIGINT AS epoch_id,
    (base + epoch_id * step)::BIGINT AS range_start, least(range_start + step, high)::BIGINT AS range_end
FROM stepped
