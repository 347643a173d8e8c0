WITH effective AS (
    SELECT * FROM commit_log WHERE decision = 'committed'
    QUALIFY commit_id = min(commit_id) OVER (PARTITION BY job_id, epoch_id)
), accepted AS (
    SELECT DISTINCT commit_id, job_id, epoch_id, receipt.partition_id, receipt.attempt_number
    FROM (SELECT *, unnest(receipts) AS receipt FROM effective)
), epochs AS (
    SELECT job_id, epoch_id, if(bool_or(decision = 'committed'), 'superseded', 'aborted') AS fate
    FROM commit_log GROUP BY job_id, epoch_id
)
SELECT job_id, epoch_id, partition_id, attempt_number, coalesce(fate, 'undecided') AS reason,
       count(*) AS row_count, sum(strlen(string_value))::BIGINT AS value_bytes
FROM staged_rows ANTI JOIN accepted USING (job_id, epoch_id, partition_id, attempt_number)
LEFT JOIN epochs USING (job_id, epoch_id)
GROUP BY ALL
