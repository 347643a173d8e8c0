WITH numbered AS (
    SELECT *, CASE WHEN appended_at < TIMESTAMPTZ '2025-03-07 00:00:00+00' THEN 1
                   WHEN appended_at < TIMESTAMPTZ '2025-03-12 00:00:00+00' THEN 2 ELSE 4 END AS write_no
    FROM feed_records
)
SELECT feed_id, source_partition, row_offset, if(write_no < 4, event_time, NULL) AS event_time,
       if(write_no > 1, record_key, NULL) AS record_key, string_value, write_no
FROM numbered
