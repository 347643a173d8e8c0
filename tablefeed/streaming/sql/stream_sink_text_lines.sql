-- Leaves out line_text, whose query id differs from run to run.
WITH size AS (SELECT greatest(4, ceil(count(*) / 500000))::BIGINT AS writers FROM feed_records)
SELECT 'row' AS line_kind, (((feed_id + row_offset) % writers + writers) % writers)::INT AS partition_id,
       concat_ws(',', '[' || feed_id, source_partition, row_offset, coalesce(record_key, 'null'), string_value || ']')
           .replace('\', '\\').replace(chr(10), '\n').replace(chr(13), '\r') AS row_text
FROM (SELECT *, (SELECT writers FROM size) AS writers FROM feed_records)
UNION ALL
SELECT 'abort', 0, NULL
