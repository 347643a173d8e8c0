-- Leaves out job_id and attempt_number, which differ from run to run.
WITH size AS (SELECT greatest(4, ceil(count(*) / 500000))::BIGINT AS writers FROM lineitem),
assigned AS (
    SELECT *, (((l_orderkey) % writers + writers) % writers)::INT AS partition_id
    FROM (SELECT *, (SELECT writers FROM size) AS writers FROM lineitem)
)
SELECT partition_id, count(assigned.writers) AS row_count, 'append' AS write_mode, 'committed' AS decision,
       planned.writers::INT AS receipt_count
FROM (SELECT writers, unnest(range(writers))::INT AS partition_id FROM size) AS planned
LEFT JOIN assigned USING (partition_id)
GROUP BY ALL
