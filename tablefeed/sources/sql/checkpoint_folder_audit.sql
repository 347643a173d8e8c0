-- Leaves out job_id, which differs from run to run.
WITH size AS (
    SELECT greatest(3, ceil(count(*) / 500000))::BIGINT AS partitions,
           greatest(1, ceil(count(*) / (4 * partitions)))::BIGINT AS step
    FROM feed_records
), entries AS (
    SELECT run_no, unnest(range(run_no + 2)) AS epoch_id, partitions, step
    FROM (SELECT unnest([1, 2]) AS run_no, * FROM size)
)
SELECT run_no, epoch_id, unnest(range(1, partitions + 1))::INT AS source_partition,
       (epoch_id + 1) * step AS end_offset, (run_no, epoch_id) <> (1, 2) AS is_committed, false AS is_rewind,
       (2 * run_no - 1)::BIGINT AS resume_epoch, 2 * run_no * step AS resume_offset,
       if(run_no = 1, 3 * step, NULL) AS replay_to
FROM entries
