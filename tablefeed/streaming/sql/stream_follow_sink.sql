SELECT * FROM feed_records
