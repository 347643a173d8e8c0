WITH members AS (
    SELECT feed_id, source_partition, max(reached) AS reached
    FROM (
        SELECT feed_id, unnest(range(1, partition_count + 1)) AS source_partition, start_offset AS reached FROM feeds
        UNION ALL
        SELECT feed_id, source_partition, greatest(row_offset, start_offset)
        FROM feed_records JOIN feeds USING (feed_id)
    ) GROUP BY ALL
)
SELECT feed_id,
       concat('{"partitionOffsets":[',
              string_agg(printf('{"partition":%d,"offset":%d}', source_partition, reached), ','
                         ORDER BY source_partition),
              ']}') AS offset_json,
       count(source_partition)::INT AS member_count
FROM feeds LEFT JOIN members USING (feed_id) GROUP BY feed_id
