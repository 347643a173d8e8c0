WITH instants AS (
    SELECT feed_id, source_partition, appended_at, min(row_offset) AS lowest, max(row_offset) AS highest
    FROM feed_records GROUP BY ALL
)
SELECT feed_id, source_partition, lag(appended_at) OVER in_time AS stalled_at, appended_at AS resumed_at,
       lag(highest) OVER in_time AS last_offset, lowest AS next_offset
FROM instants
WINDOW in_time AS (PARTITION BY feed_id, source_partition ORDER BY appended_at)
QUALIFY epoch_us(resumed_at) - epoch_us(stalled_at) > 3600000000
