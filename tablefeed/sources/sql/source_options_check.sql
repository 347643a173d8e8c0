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
), judged AS (
    SELECT *, CASE WHEN kind IS NULL OR kind NOT IN ('batch', 'microbatch', 'continuous') THEN 'kind'
                   WHEN partitions IS NULL THEN 'not_integer'
                   WHEN kind <> 'continuous' AND step IS NULL THEN 'not_integer'
                   WHEN kind = 'continuous' AND (first_offset IS NULL OR last_offset IS NULL) THEN 'not_integer'
                   WHEN partitions < 1 THEN 'partitions'
                   WHEN kind <> 'continuous' AND step < 1 THEN 'rowsperpartition'
                   WHEN kind = 'continuous' AND last_offset <= first_offset THEN 'end' END AS problem
    FROM requests
)
SELECT request_id, problem,
       CASE WHEN problem IS NULL THEN partitions END AS partition_count,
       CASE WHEN problem IS NULL AND kind <> 'continuous' THEN step END AS rows_per_partition,
       CASE WHEN problem IS NULL AND kind = 'continuous' THEN first_offset END AS start_offset,
       CASE WHEN problem IS NULL AND kind = 'continuous' THEN last_offset END AS end_offset
FROM judged
