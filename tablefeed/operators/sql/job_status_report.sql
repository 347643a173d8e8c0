WITH decisions AS (
    SELECT job_id, arg_max(decision, commit_id) AS last_decision,
           count(DISTINCT epoch_id) FILTER (decision = 'committed') AS commits,
           count(*) FILTER (decision <> 'committed') AS aborts
    FROM commit_log GROUP BY job_id
), attempts AS (
    SELECT job_id, count(DISTINCT (epoch_id, partition_id)) AS tasks, count(*) AS tries,
           count(*) FILTER (outcome IS DISTINCT FROM 'committed') AS failures,
           sum(input_rows) FILTER (outcome IS DISTINCT FROM 'committed')::BIGINT AS failed_rows
    FROM (SELECT DISTINCT * FROM task_attempts) GROUP BY job_id
)
SELECT job_id, last_decision, coalesce(commits, 0) AS committed_epochs, coalesce(aborts, 0) AS abort_count,
       coalesce(tasks, 0) AS task_count, coalesce(tries, 0) AS attempt_count, coalesce(failures, 0) AS failed_attempts,
       coalesce(failed_rows, 0) AS failed_input_rows
FROM write_jobs LEFT JOIN decisions USING (job_id) LEFT JOIN attempts USING (job_id)
