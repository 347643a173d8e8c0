SELECT if(epoch_us(appended_at) - epoch_us(event_time) <= 3600000000, 'main', 'late') AS sink_name, feed_id,
       count(*) AS row_count, sum(strlen(string_value))::BIGINT AS value_bytes
FROM feed_records GROUP BY ALL
