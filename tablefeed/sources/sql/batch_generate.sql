WITH settings AS (
    SELECT request_id, lower(setting.opt_key) AS name, last(setting.opt_value ORDER BY place) AS text
    FROM (
        SELECT request_id, unnest(option_list) AS setting, generate_subscripts(option_list, 1) AS place
        FROM source_requests
    ) GROUP BY ALL
), defaults AS (
    SELECT request_id, unnest(['partitions', 'rowsperpartition', 'start', 'end']) AS name,
           unnest([5, 5, 0, 1000000]) AS fallback
    FROM source_requests
), numbers AS (
    SELECT request_id, name,
           CASE WHEN settings.name IS NULL THEN fallback
                WHEN regexp_full_match(text, '[+-]?[0-9]+') THEN try_cast(text AS INT) END AS number
    FROM defaults LEFT JOIN settings USING (request_id, name)
), requests AS (
    SELECT request_id, lower(source_kind) AS kind, trigger_count, run_ms,
           max(number) FILTER (name = 'partitions') AS partitions,
           max(number) FILTER (name = 'rowsperpartition') AS step,
           max(number::BIGINT) FILTER (name = 'start') AS first_offset,
           max(number::BIGINT) FILTER (name = 'end') AS last_offset
    FROM source_requests JOIN numbers USING (request_id) GROUP BY ALL
), positions AS (
    SELECT *, unnest(range(1, step::BIGINT + 1)) AS row_offset
    FROM (
        SELECT *, unnest(range(1, partitions::BIGINT + 1))::INT AS source_partition
        FROM requests WHERE kind = 'batch'
    )
)
SELECT request_id, source_partition, row_offset,
       printf('Partition: %d || Row %d of %d', source_partition, row_offset, step) AS string_value
FROM positions
