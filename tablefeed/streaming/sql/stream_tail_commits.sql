WITH effective AS (
    SELECT * FROM commit_log WHERE decision = 'committed'
    QUALIFY commit_id = min(commit_id) OVER (PARTITION BY job_id, epoch_id)
), accepted AS (
    SELECT DISTINCT commit_id, job_id, epoch_id, receipt.partition_id, receipt.attempt_number
    FROM (SELECT *, unnest(receipts) AS receipt FROM effective)
), released AS (
    SELECT commit_id, string_value FROM staged_rows JOIN accepted USING (job_id, epoch_id, partition_id, attempt_number)
)
SELECT job_id, epoch_id, commit_id, count(string_value) AS row_count,
       coalesce(sum(strlen(string_value)), 0)::BIGINT AS value_bytes
FROM effective LEFT JOIN released USING (commit_id) GROUP BY ALL
