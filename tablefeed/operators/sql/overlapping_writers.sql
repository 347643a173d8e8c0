WITH active AS (
    SELECT job_id, target_path, submitted_at, max(decided_at) AS ended_at
    FROM write_jobs JOIN commit_log USING (job_id) GROUP BY ALL HAVING ended_at > submitted_at
)
SELECT earlier.job_id AS first_job_id, later.job_id AS second_job_id, target_path,
       later.submitted_at AS overlap_start, least(earlier.ended_at, later.ended_at) AS overlap_end
FROM active AS earlier JOIN active AS later USING (target_path)
WHERE (earlier.submitted_at, earlier.job_id) < (later.submitted_at, later.job_id) AND overlap_start < overlap_end
