WITH size AS (
    SELECT greatest(3, ceil(count(*) / 500000))::BIGINT AS partitions,
           greatest(1, ceil(count(*) / (1 * partitions)))::BIGINT AS step
    FROM feed_records
), positions AS (
    SELECT source_partition, unnest(range(1, 1 * step + 1)) AS row_offset, step
    FROM (SELECT unnest(range(1, partitions + 1))::INT AS source_partition, step FROM size)
)
SELECT printf('Partition: %d || Row %d of %d', source_partition, row_offset, step) AS string_value FROM positions
