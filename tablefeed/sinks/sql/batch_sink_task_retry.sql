-- Leaves out aborted_attempts, which depends on what else was running when the writer failed.
WITH size AS (SELECT greatest(4, ceil(count(*) / 500000))::BIGINT AS writers FROM feed_records),
assigned AS (
    SELECT *, (((feed_id + row_offset) % writers + writers) % writers)::INT AS partition_id
    FROM (SELECT *, (SELECT writers FROM size) AS writers FROM feed_records)
)
SELECT partition_id, count(string_value) AS row_count, coalesce(sum(strlen(string_value)), 0)::BIGINT AS value_bytes
FROM (SELECT unnest(range(writers))::INT AS partition_id FROM size) AS planned
LEFT JOIN assigned USING (partition_id)
GROUP BY ALL
