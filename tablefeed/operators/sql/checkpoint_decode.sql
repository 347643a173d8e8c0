WITH documents AS (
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
), entries AS (
    SELECT *, CASE WHEN row_num IS NOT NULL THEN 'scalar'
                   WHEN len([m FOR m IN members IF m.number IS NULL OR m.reached IS NULL]) = 0 THEN 'vector'
                   ELSE 'unreadable' END AS offset_form
    FROM fields
), listed AS (
    SELECT job_id, epoch_id, member.number AS source_partition, max(member.reached) AS reached
    FROM (SELECT *, unnest(members) AS member FROM entries WHERE offset_form = 'vector') GROUP BY ALL
)
SELECT job_id, epoch_id, source_partition, offset_form, coalesce(row_num, reached) AS end_offset, is_committed
FROM entries LEFT JOIN listed USING (job_id, epoch_id)
