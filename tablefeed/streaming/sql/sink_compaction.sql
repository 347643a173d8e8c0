SELECT feed_id, count(*) AS row_count, sum(strlen(string_value))::BIGINT AS value_bytes
FROM feed_records GROUP BY feed_id
