WITH effective AS (
    SELECT * FROM commit_log WHERE decision = 'committed'
    QUALIFY commit_id = min(commit_id) OVER (PARTITION BY job_id, epoch_id)
), writers AS (
    SELECT commit_id, receipt.partition_id, max(receipt.row_count) AS written
    FROM (SELECT commit_id, unnest(receipts) AS receipt FROM effective)
    WHERE receipt.partition_id IS NOT NULL GROUP BY ALL
), epochs AS (
    SELECT job_id, epoch_id, coalesce(sum(written), 0)::BIGINT AS row_count,
           coalesce(max(written), 0) AS largest_writer_rows,
           epoch_us(decided_at) - epoch_us(logged_at) AS duration_us
    FROM effective JOIN (SELECT DISTINCT job_id, epoch_id, logged_at FROM checkpoint_log) USING (job_id, epoch_id)
    LEFT JOIN writers USING (commit_id) GROUP BY ALL
)
SELECT epochs.*, CASE WHEN duration_us > 0 THEN row_count / (duration_us / 1e6) END AS rows_per_second,
       duration_us > trigger_ms::BIGINT * 1000 AS overran
FROM epochs LEFT JOIN write_jobs USING (job_id)
