SELECT feed_id, timezone('UTC', date_trunc('hour', timezone('UTC', event_time))) AS hour_start,
       count(*) AS row_count, sum(strlen(string_value))::BIGINT AS value_bytes,
       count(*) FILTER (epoch_us(appended_at) - epoch_us(event_time) > 3600000000) AS late_rows
FROM feed_records WHERE event_time IS NOT NULL GROUP BY ALL
