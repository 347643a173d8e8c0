SELECT unnest(['append', 'complete', 'update']) AS write_mode, event_type, row_count
FROM (SELECT event_type, count(*) AS row_count FROM events GROUP BY event_type)
