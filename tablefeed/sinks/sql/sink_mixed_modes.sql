WITH written AS (
    SELECT *, (1 + (row_offset % 6 + 6) % 6)::INT AS write_no,
        (((feed_id::HUGEINT + row_offset) % writers + writers) % writers)::INT AS partition_id
    FROM feed_records, (SELECT greatest(4, (count(*) + 499999) // 500000) AS writers FROM feed_records)
)
SELECT folder_name, after_write, feed_id, source_partition, row_offset, record_key, string_value, write_no,
    partition_id, folder_name || '-' || write_no AS job_id
FROM written AS own, (VALUES ('plain'), ('compacted')) AS folders(folder_name),
    (VALUES (1, 2), (3, 6)) AS points(first_write, after_write)
WHERE write_no BETWEEN first_write AND after_write AND NOT EXISTS (
    FROM written AS later
    WHERE later.write_no IN (2, 4, 6) AND later.write_no BETWEEN own.write_no + 1 AND after_write
        AND later.feed_id = own.feed_id AND later.record_key = own.record_key
)
