WITH decisions AS (
    SELECT *, coalesce(lower(write_mode), if(job_kind = 'batch', 'errorifexists', 'append')) AS mode
    FROM commit_log JOIN write_jobs USING (job_id)
)
SELECT commit_id AS log_id, 1::BIGINT AS line_no,
       CASE WHEN job_kind = 'batch'
            THEN printf('%s: JobId = %s, mode = %s with the following %d commit messages',
                        if(decision = 'committed', 'Commiting', 'Aborting'), job_id, mode, coalesce(len(receipts), 0))
            ELSE printf('Commiting: queryId = %s, epochId = %d, mode = %s', job_id, epoch_id, mode) END AS line_text
FROM decisions
UNION ALL
SELECT commit_id, place + 1,
       coalesce(printf('CommitMessage(%s,%d,%d)', job_id, receipt.partition_id, receipt.attempt_number), 'null')
FROM (SELECT commit_id, job_id, unnest(receipts) AS receipt, generate_subscripts(receipts, 1) AS place FROM decisions)
