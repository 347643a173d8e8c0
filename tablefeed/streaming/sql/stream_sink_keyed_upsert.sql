SELECT feed_id, record_key, source_partition, row_offset, appended_at, string_value
FROM feed_records WHERE record_key IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY feed_id, record_key ORDER BY appended_at DESC, source_partition DESC, row_offset DESC
) = 1
