WITH named AS (
    SELECT commit_id, receipt.partition_id AS writer, count(*) AS times
    FROM (SELECT commit_id, unnest(receipts) AS receipt FROM commit_log) GROUP BY ALL
), counted AS (
    SELECT commit_id, job_id, epoch_id,
           (greatest(task_count, 0) - count(*) FILTER (writer >= 0 AND writer < task_count))::INT AS missing_writers,
           count(*) FILTER (writer >= 0 AND writer < task_count AND times > 1)::INT AS repeated_writers,
           coalesce(sum(times) FILTER (writer IS NULL), 0)::INT AS null_receipts,
           coalesce(sum(times) FILTER (writer < 0 OR writer >= task_count), 0)::INT AS stray_receipts
    FROM commit_log LEFT JOIN named USING (commit_id) WHERE decision = 'committed'
    GROUP BY commit_id, job_id, epoch_id, task_count
)
SELECT *, missing_writers + repeated_writers + null_receipts + stray_receipts = 0 AS is_complete FROM counted
