WITH written AS (
    SELECT feed_id, record_key, strlen(string_value) AS bytes, (1 + (row_offset % 5 + 5) % 5)::INT AS added_in
    FROM feed_records
), removed AS (
    SELECT *, least(if(added_in < 3, 3, NULL), (
        SELECT min(later.added_in) FROM written AS later
        WHERE later.added_in IN (2, 5) AND later.added_in > own.added_in
            AND later.feed_id = own.feed_id AND later.record_key = own.record_key
    )) AS removed_in
    FROM written AS own
), changes AS (
    SELECT added_in AS commit_no, feed_id, 1 AS sign, bytes FROM written
    UNION ALL
    SELECT removed_in, feed_id, -1, bytes FROM removed WHERE removed_in IS NOT NULL
)
SELECT commit_no, feed_id, count(*) FILTER (sign > 0) AS added_rows, count(*) FILTER (sign < 0) AS retracted_rows,
    (sum(sum(sign)) OVER so_far)::BIGINT AS row_count, (sum(sum(sign * bytes)) OVER so_far)::BIGINT AS value_bytes
FROM changes
GROUP BY commit_no, feed_id
WINDOW so_far AS (PARTITION BY feed_id ORDER BY commit_no)
