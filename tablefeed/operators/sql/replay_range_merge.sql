WITH ranges AS (
    SELECT replay_id, feed_id, coalesce(start_offset, 0) AS range_start,
           coalesce(end_offset, range_start + 5) AS range_end
    FROM replay_requests
), reached AS (
    SELECT *, max(range_end) OVER (
        PARTITION BY feed_id ORDER BY range_start, replay_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS reach
    FROM ranges WHERE range_end > range_start
), grouped AS (
    SELECT *, count(*) FILTER (range_start > reach) OVER (PARTITION BY feed_id ORDER BY range_start, replay_id) AS part
    FROM reached
)
SELECT feed_id, min(range_start) AS range_start, max(range_end) AS range_end, count(*) AS request_count
FROM grouped GROUP BY feed_id, part
