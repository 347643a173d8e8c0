WITH commits AS (
    SELECT *, min(commit_id) OVER (PARTITION BY job_id, epoch_id) AS first_commit_id
    FROM commit_log WHERE decision = 'committed'
), content AS (
    SELECT DISTINCT commit_id, source_partition, row_offset, record_key, string_value
    FROM (SELECT commit_id, job_id, epoch_id, unnest(receipts, recursive := true) FROM commits)
    JOIN staged_rows USING (job_id, epoch_id, partition_id, attempt_number)
), repeats AS (
    SELECT commit_id, first_commit_id, job_id, epoch_id FROM commits WHERE commit_id <> first_commit_id
), original AS (
    SELECT repeats.commit_id, content.* EXCLUDE (commit_id)
    FROM repeats JOIN content ON content.commit_id = first_commit_id
), missing AS (
    SELECT commit_id, count(*) AS size FROM (FROM original EXCEPT FROM content) GROUP BY commit_id
), extra AS (
    SELECT commit_id, count(*) AS size FROM (FROM content EXCEPT FROM original) GROUP BY commit_id
)
SELECT repeats.*, coalesce(missing.size, 0) AS missing_rows, coalesce(extra.size, 0) AS extra_rows,
       missing_rows + extra_rows = 0 AS is_identical
FROM repeats LEFT JOIN missing USING (commit_id) LEFT JOIN extra USING (commit_id)
