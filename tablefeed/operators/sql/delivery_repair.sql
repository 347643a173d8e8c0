WITH records AS (SELECT DISTINCT * FROM feed_records), effective AS (
    SELECT * FROM commit_log WHERE decision = 'committed'
    QUALIFY commit_id = min(commit_id) OVER (PARTITION BY job_id, epoch_id)
), accepted AS (
    SELECT DISTINCT commit_id, job_id, epoch_id, receipt.partition_id, receipt.attempt_number
    FROM (SELECT *, unnest(receipts) AS receipt FROM effective)
), delivered AS (
    SELECT job_id, feed_id, source_partition, row_offset, record_key AS delivered_key, string_value AS delivered_value
    FROM staged_rows JOIN accepted USING (job_id, epoch_id, partition_id, attempt_number) JOIN write_jobs USING (job_id)
    WHERE lower(write_mode) IS DISTINCT FROM 'complete'
), spans AS (
    SELECT job_id, feed_id, source_partition, min(row_offset) AS lowest, max(row_offset) AS highest
    FROM delivered GROUP BY ALL
)
SELECT job_id, source_partition, row_offset, record_key, string_value, count(delivered_value) AS delivered_count,
       CASE WHEN delivered_count = 0 THEN 'restored'
            WHEN bool_or(delivered_value <> string_value OR delivered_key IS DISTINCT FROM record_key) THEN 'corrected'
            WHEN delivered_count > 1 THEN 'deduplicated' ELSE 'kept' END AS repair_kind
FROM spans JOIN records USING (feed_id, source_partition)
LEFT JOIN delivered USING (job_id, feed_id, source_partition, row_offset)
WHERE row_offset BETWEEN lowest AND highest
GROUP BY job_id, source_partition, row_offset, record_key, string_value
