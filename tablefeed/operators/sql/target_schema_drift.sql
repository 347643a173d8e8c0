WITH pairs AS (
    SELECT job_id, target_path,
           lag(job_id) OVER (PARTITION BY target_path ORDER BY submitted_at, job_id) AS previous_job_id
    FROM write_jobs WHERE declared_columns IS NOT NULL QUALIFY previous_job_id IS NOT NULL
), declared AS (
    SELECT job_id, lower(member.col_name) AS col_name, first(lower(member.col_type) ORDER BY place) AS col_type
    FROM (
        SELECT job_id, unnest(declared_columns) AS member, generate_subscripts(declared_columns, 1) AS place
        FROM write_jobs
    ) WHERE member.col_name IS NOT NULL GROUP BY ALL
), earlier AS (
    SELECT pairs.job_id, col_name, col_type FROM pairs JOIN declared ON declared.job_id = previous_job_id
)
SELECT job_id, col_name, target_path, previous_job_id,
       CASE WHEN earlier.col_name IS NULL THEN 'added' WHEN declared.col_name IS NULL THEN 'dropped'
            WHEN earlier.col_type IS DISTINCT FROM declared.col_type THEN 'retyped' END AS change_kind,
       earlier.col_type AS old_type, declared.col_type AS new_type
FROM declared FULL JOIN earlier USING (job_id, col_name) JOIN pairs USING (job_id)
WHERE change_kind IS NOT NULL
