WITH ordered AS (
    SELECT *, count(*) FILTER (decision = 'committed') OVER in_order AS commits_before,
           lead(decided_at) OVER in_order AS next_at
    FROM commit_log WINDOW in_order AS (PARTITION BY job_id ORDER BY commit_id)
), streaks AS (
    SELECT min(commit_id) AS first_commit_id, job_id, arg_min(epoch_id, commit_id) AS epoch_id, count(*) AS abort_count,
           arg_min(decided_at, commit_id) AS first_abort_at, last(next_at ORDER BY commit_id) AS recovered_at
    FROM ordered WHERE decision <> 'committed' GROUP BY job_id, commits_before
)
SELECT *, epoch_us(recovered_at) - epoch_us(first_abort_at) AS outage_us FROM streaks
