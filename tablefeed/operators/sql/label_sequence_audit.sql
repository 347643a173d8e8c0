WITH lines AS (SELECT DISTINCT * FROM console_lines), labels AS (
    SELECT log_id, line_no, regexp_extract(
        line_text,
        '(?s)^JobId: ([A-Za-z0-9-]+) \| Partition: [0-9]{1,9}, AttemptNumber: [0-9]{1,9} \| \*\*\* '
        || '\[Partition: ([0-9]{1,9}) \|\| Row (-?[0-9]{1,9}) (.*)\] \*\*\*$',
        ['job', 'source', 'place', 'tail']
    ) AS found
    FROM lines
), offsets AS (
    SELECT found.job AS job_id, found.source::INT AS source_partition, found.place::BIGINT AS row_offset
    FROM labels WHERE found.job <> ''
)
SELECT job_id, source_partition, min(row_offset) AS first_offset, max(row_offset) AS last_offset,
       count(*) AS line_count,
       max(row_offset) - min(row_offset) + 1 - count(DISTINCT row_offset) AS missing_offsets,
       count(*) - count(DISTINCT row_offset) AS repeated_lines
FROM offsets GROUP BY job_id, source_partition
