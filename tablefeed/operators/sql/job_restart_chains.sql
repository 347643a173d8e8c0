WITH RECURSIVE traced(job_id, root_job_id, restart_depth) AS (
    SELECT job_id, job_id, 0 FROM write_jobs
    WHERE resumed_from IS NULL OR resumed_from NOT IN (SELECT job_id FROM write_jobs)
    UNION ALL
    SELECT child.job_id, root_job_id, restart_depth + 1
    FROM write_jobs AS child JOIN traced ON child.resumed_from = traced.job_id
)
SELECT job_id, root_job_id, restart_depth,
       nullif(count(root_job_id) OVER (PARTITION BY root_job_id), 0) AS chain_size
FROM write_jobs LEFT JOIN traced USING (job_id)
