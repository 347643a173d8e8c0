WITH written AS (
    FROM feed_records
    JOIN (VALUES (1, 0, 1), (2, 1, 1), (3, 2, 2), (4, 3, 2), (5, 3, 3)) AS writes(write_no, remainder, made_in)
        ON remainder = (row_offset % 4 + 4) % 4
), judged AS (
    SELECT *, write_no <> 4 AND NOT EXISTS (
        FROM written AS later
        WHERE later.write_no IN (3, 5) AND later.write_no > own.write_no AND later.made_in <= round_no
            AND later.feed_id = own.feed_id AND later.record_key = own.record_key
    ) AS is_visible
    FROM written AS own JOIN (VALUES (1), (2), (3)) AS rounds(round_no) ON made_in <= round_no
)
SELECT round_no, write_no, feed_id, if(write_no = 4, 'refused', 'committed') AS outcome,
    count(*) FILTER (is_visible) AS row_count, sum(if(is_visible, strlen(string_value), 0))::BIGINT AS value_bytes
FROM judged
GROUP BY ALL
