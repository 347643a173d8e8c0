SELECT entry.job_id, entry.epoch_id, logged_at, count(commit_id) AS abort_count
FROM (SELECT DISTINCT job_id, epoch_id, logged_at FROM checkpoint_log) AS entry
LEFT JOIN commit_log AS decided
    ON decided.job_id = entry.job_id AND decided.epoch_id = entry.epoch_id
    AND epoch_us(decided_at) - epoch_us(logged_at) BETWEEN 0 AND 30000000
GROUP BY ALL HAVING count(*) FILTER (decision = 'committed') = 0
