SELECT DISTINCT * FROM feed_records
