-- Leaves out job_id and attempt_number, which differ from run to run.
WITH size AS (
    SELECT greatest(3, ceil(count(*) / 500000))::BIGINT AS partitions,
           greatest(1, ceil(count(*) / (4 * partitions)))::BIGINT AS step
    FROM feed_records
), positions AS (
    SELECT source_partition, unnest(range(1, 4 * step + 1)) AS row_offset, step
    FROM (SELECT unnest(range(1, partitions + 1))::INT AS source_partition, step FROM size)
)
SELECT printf('Partition: %d || Row %d in range of ({"rowNum":%d} through {"rowNum":%d}]',
              source_partition, row_offset, (row_offset - 1) // step * step, ((row_offset - 1) // step + 1) * step)
           AS string_value,
       (row_offset - 1) // step AS epoch_id, source_partition - 1 AS partition_id
FROM positions
