SELECT feed_id, source_partition, count(*) AS row_count, sum(strlen(string_value))::BIGINT AS value_bytes,
    max(row_offset) AS high_offset, count(*) FILTER (is_early) AS seeded_rows,
    max(row_offset) FILTER (is_early) AS seeded_offset
FROM (SELECT *, appended_at < TIMESTAMPTZ '2025-03-10 00:00:00+00' AS is_early FROM feed_records)
GROUP BY ALL
