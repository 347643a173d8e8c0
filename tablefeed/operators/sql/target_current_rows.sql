WITH effective AS (
    SELECT * FROM commit_log WHERE decision = 'committed'
    QUALIFY commit_id = min(commit_id) OVER (PARTITION BY job_id, epoch_id)
), accepted AS (
    SELECT DISTINCT commit_id, job_id, epoch_id, receipt.partition_id, receipt.attempt_number
    FROM (SELECT *, unnest(receipts) AS receipt FROM effective)
), commits AS (
    SELECT commit_id, target_path,
           coalesce(lower(write_mode), if(job_kind = 'batch', 'errorifexists', 'append')) AS mode,
           commit_id = min(commit_id) OVER (PARTITION BY target_path) AS is_first
    FROM effective JOIN write_jobs USING (job_id)
), brought AS (
    SELECT target_path, commit_id, source_partition, row_offset, record_key, string_value, mode
    FROM staged_rows JOIN accepted USING (job_id, epoch_id, partition_id, attempt_number) JOIN commits USING (commit_id)
    WHERE is_first OR mode NOT IN ('errorifexists', 'ignore')
)
SELECT * EXCLUDE (mode) FROM brought AS kept
WHERE NOT EXISTS (
    SELECT 1 FROM commits AS later
    WHERE later.target_path = kept.target_path AND later.commit_id > kept.commit_id
        AND later.mode IN ('overwrite', 'complete')
) AND NOT EXISTS (
    SELECT 1 FROM brought AS later
    WHERE later.target_path = kept.target_path AND later.commit_id > kept.commit_id AND later.mode = 'update'
        AND later.record_key = kept.record_key
)
