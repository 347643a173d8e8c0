-- Leaves out attempt_number, and candidate_files, which depends on the filters' false positives.
WITH sought AS (
    SELECT feed_id, record_key FROM feed_records WHERE record_key IS NOT NULL
    GROUP BY feed_id, record_key ORDER BY max(strlen(string_value)) DESC, feed_id, record_key LIMIT 20
), traced AS (
    SELECT feed_id, source_partition, row_offset, record_key, count(*) AS row_count,
        (1 + (row_offset % 3 + 3) % 3)::INT AS write_no,
        (((feed_id::HUGEINT + row_offset) % writers + writers) % writers)::INT AS partition_id
    FROM feed_records JOIN sought USING (feed_id, record_key),
        (SELECT greatest(4, (count(*) + 499999) // 500000) AS writers FROM feed_records)
    GROUP BY ALL
)
SELECT *, write_no::VARCHAR AS job_id,
    count(DISTINCT (write_no, partition_id)) OVER (PARTITION BY feed_id, record_key) AS holding_files
FROM traced
