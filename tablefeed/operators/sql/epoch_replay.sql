WITH records AS (SELECT DISTINCT * FROM feed_records), documents AS (
    SELECT DISTINCT job_id, epoch_id, is_committed, CASE WHEN json_valid(offset_json) THEN offset_json END AS body
    FROM checkpoint_log
), fields AS (
    SELECT job_id, epoch_id, is_committed,
           CASE WHEN regexp_full_match((body -> '$.rowNum')::VARCHAR, '-?[0-9]+')
                THEN try_cast(body ->> '$.rowNum' AS BIGINT) END AS row_num,
           CASE WHEN json_type(body, '$.partitionOffsets') = 'ARRAY' THEN [
               {'number': CASE WHEN regexp_full_match((member -> '$.partition')::VARCHAR, '-?[0-9]+')
                               THEN try_cast(member ->> '$.partition' AS INT) END,
                'reached': CASE WHEN regexp_full_match((member -> '$.offset')::VARCHAR, '-?[0-9]+')
                                THEN try_cast(member ->> '$.offset' AS BIGINT) END}
               FOR member IN json_extract(body, '$.partitionOffsets[*]')
           ] END AS members
    FROM documents
), ranges AS (
    SELECT job_id, epoch_id, feed_id, row_num AS range_end,
           coalesce(lag(row_num) OVER (PARTITION BY job_id ORDER BY epoch_id), start_offset, 0) AS range_start
    FROM fields JOIN write_jobs USING (job_id) LEFT JOIN feeds USING (feed_id) WHERE row_num IS NOT NULL
)
SELECT job_id, epoch_id, source_partition, row_offset, range_start, range_end, string_value
FROM ranges JOIN records USING (feed_id) WHERE row_offset > range_start AND row_offset <= range_end
