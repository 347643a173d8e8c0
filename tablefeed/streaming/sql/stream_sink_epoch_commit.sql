-- Leaves out job_id, which differs from run to run.
WITH size AS (SELECT greatest(4, ceil(count(*) / 500000))::BIGINT AS writers FROM feed_records),
assigned AS (
    SELECT *, (((feed_id + row_offset) % writers + writers) % writers)::INT AS partition_id
    FROM (SELECT *, (SELECT writers FROM size) AS writers FROM feed_records)
), epochs AS (
    SELECT *, dense_rank() OVER (ORDER BY floor(epoch_us(appended_at) / 86400e6)) - 1 AS epoch_id FROM assigned
)
SELECT epoch_id, partition_id, count(feed_id) AS row_count, 'append' AS write_mode, 'committed' AS decision
FROM (SELECT epoch_id, unnest(range(writers))::INT AS partition_id FROM (SELECT DISTINCT epoch_id, writers FROM epochs))
LEFT JOIN epochs USING (epoch_id, partition_id)
GROUP BY ALL
