WITH size AS (
    SELECT greatest(3, ceil(count(*) / 500000))::BIGINT AS partitions,
           greatest(1, ceil(count(*) / (3 * partitions)))::BIGINT AS step
    FROM feed_records
)
SELECT epoch_id, 'committed' AS decision, partitions * step AS row_count,
       epoch_id * step + 1 AS first_offset, (epoch_id + 1) * step AS last_offset
FROM (SELECT *, unnest(range(3)) AS epoch_id FROM size)
UNION ALL
SELECT 1, 'aborted', 0, NULL, NULL
