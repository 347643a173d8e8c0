WITH records AS (SELECT DISTINCT * FROM feed_records), effective AS (
    SELECT * FROM commit_log WHERE decision = 'committed'
    QUALIFY commit_id = min(commit_id) OVER (PARTITION BY job_id, epoch_id)
), accepted AS (
    SELECT DISTINCT commit_id, job_id, epoch_id, receipt.partition_id, receipt.attempt_number
    FROM (SELECT *, unnest(receipts) AS receipt FROM effective)
), delivered AS (
    SELECT job_id, feed_id, source_partition, row_offset, string_value AS delivered_value
    FROM staged_rows JOIN accepted USING (job_id, epoch_id, partition_id, attempt_number) JOIN write_jobs USING (job_id)
    WHERE lower(write_mode) IS DISTINCT FROM 'complete'
), spans AS (
    SELECT job_id, feed_id, source_partition, min(row_offset) AS lowest, max(row_offset) AS highest
    FROM delivered GROUP BY ALL
), lost AS (
    SELECT job_id, count(*) AS size
    FROM spans JOIN records USING (feed_id, source_partition)
    ANTI JOIN delivered USING (job_id, source_partition, row_offset)
    WHERE row_offset BETWEEN lowest AND highest GROUP BY job_id
)
SELECT job_id, count(*) AS delivered_rows, count(*) - count(DISTINCT (source_partition, row_offset)) AS duplicate_rows,
       coalesce(any_value(lost.size), 0) AS lost_records,
       count(DISTINCT (source_partition, row_offset)) FILTER (delivered_value <> string_value) AS altered_records,
       count(DISTINCT (source_partition, row_offset)) FILTER (string_value IS NULL) AS unknown_records
FROM delivered LEFT JOIN records USING (feed_id, source_partition, row_offset) LEFT JOIN lost USING (job_id)
GROUP BY job_id
