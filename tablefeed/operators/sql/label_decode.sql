WITH lines AS (SELECT DISTINCT * FROM console_lines), labels AS (
    SELECT log_id, line_no, regexp_extract(
        line_text,
        '(?s)^JobId: ([A-Za-z0-9-]+) \| Partition: [0-9]{1,9}, AttemptNumber: [0-9]{1,9} \| \*\*\* '
        || '\[Partition: ([0-9]{1,9}) \|\| Row (-?[0-9]{1,9}) (.*)\] \*\*\*$',
        ['job', 'source', 'place', 'tail']
    ) AS found
    FROM lines
), tails AS (
    SELECT *,
        regexp_extract(found.tail, '^of (-?[0-9]{1,9})$', 1) AS size,
        regexp_extract(
            found.tail,
            '^in range of \(\{"rowNum":(-?[0-9]{1,9})\} through \{"rowNum":(-?[0-9]{1,9})\}\]$', ['low', 'high']
        ) AS step,
        regexp_extract(found.tail, '^in range of (-?[0-9]{1,9}) and (-?[0-9]{1,9})$', ['low', 'high']) AS paced
    FROM labels
)
SELECT log_id, line_no, found.job AS job_id,
       CASE WHEN size <> '' THEN 'batch' WHEN step.high <> '' THEN 'microbatch' ELSE 'continuous' END AS source_kind,
       found.source::INT AS source_partition, found.place::BIGINT AS row_offset,
       if(size <> '', '0', step.low || paced.low)::BIGINT AS range_start,
       (size || step.high || paced.high)::BIGINT AS range_end,
       row_offset > range_start AND row_offset <= range_end AS in_range
FROM tails WHERE size || step.high || paced.high <> ''
