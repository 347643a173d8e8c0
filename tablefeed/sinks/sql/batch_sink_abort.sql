WITH visible AS (
    SELECT unnest([1, 2, 3]) AS write_no, event_type FROM events WHERE event_type = 'click'
    UNION ALL
    SELECT 3, event_type FROM events
)
SELECT write_no, event_type, count(*) AS row_count, if(write_no = 2, 'aborted', 'committed') AS decision
FROM visible GROUP BY write_no, event_type
