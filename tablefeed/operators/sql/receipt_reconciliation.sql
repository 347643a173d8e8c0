WITH effective AS (
    SELECT * FROM commit_log WHERE decision = 'committed'
    QUALIFY commit_id = min(commit_id) OVER (PARTITION BY job_id, epoch_id)
), claims AS (
    SELECT commit_id, job_id, epoch_id, receipt.partition_id, receipt.attempt_number,
           max(receipt.row_count) AS claimed_rows
    FROM (SELECT *, unnest(receipts) AS receipt FROM effective)
    WHERE receipt.partition_id IS NOT NULL AND receipt.attempt_number IS NOT NULL GROUP BY ALL
), counted AS (
    SELECT commit_id, partition_id, attempt_number, claimed_rows, count(row_offset) AS found_rows
    FROM claims LEFT JOIN staged_rows USING (job_id, epoch_id, partition_id, attempt_number) GROUP BY ALL
)
SELECT *, CASE WHEN claimed_rows IS NULL THEN 'unclaimed' WHEN found_rows = claimed_rows THEN 'match'
               WHEN found_rows < claimed_rows THEN 'short' ELSE 'excess' END AS verdict
FROM counted
