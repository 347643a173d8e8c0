WITH positions AS (
    SELECT *, unnest(range(stored + 1, stored + 10 + 1)) AS row_offset
    FROM (SELECT stored, unnest([1, 2]) AS source_partition FROM (SELECT count(*) AS stored FROM feed_records))
)
SELECT source_partition, row_offset,
       printf('Partition: %d || Row %d in range of %d and %d', source_partition, row_offset, stored, stored + 10)
           AS string_value
FROM positions
