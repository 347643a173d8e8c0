WITH records AS (
    SELECT DISTINCT feed_id, source_partition, row_offset, timezone('UTC', appended_at)::DATE AS appended_on
    FROM feed_records
), days AS (
    SELECT feed_id, source_partition, first_day + unnest(range(last_day - first_day + 1))::INT AS replay_date
    FROM (
        SELECT feed_id, source_partition, min(appended_on) AS first_day, max(appended_on) AS last_day
        FROM records GROUP BY ALL
    )
)
SELECT feed_id, source_partition, replay_date, min(row_offset) - 1 AS start_offset,
       count(*) FILTER (appended_on = replay_date) AS record_count
FROM days JOIN records USING (feed_id, source_partition) WHERE appended_on >= replay_date
GROUP BY feed_id, source_partition, replay_date
