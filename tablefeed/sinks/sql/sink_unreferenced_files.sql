-- Leaves out file_paths and file_bytes, which differ from run to run.
WITH size AS (SELECT greatest(4, ceil(count(*) / 500000))::BIGINT AS writers FROM feed_records),
assigned AS (
    SELECT (((feed_id + row_offset) % writers + writers) % writers)::INT AS partition_id,
           appended_at < TIMESTAMPTZ '2025-03-10 00:00:00+00' AS is_early
    FROM (SELECT *, (SELECT writers FROM size) AS writers FROM feed_records)
), left_over AS (
    SELECT 1 AS write_no, partition_id, 'replaced' AS reason FROM assigned WHERE is_early
    UNION ALL SELECT 2, partition_id, 'superseded' FROM assigned WHERE partition_id = 0
    UNION ALL SELECT 3, partition_id, 'aborted' FROM assigned WHERE NOT is_early
    UNION ALL SELECT 4, partition_id, 'undecided' FROM assigned WHERE NOT is_early
)
SELECT *, count(*) AS row_count FROM left_over GROUP BY ALL
