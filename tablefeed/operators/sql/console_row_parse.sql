WITH lines AS (SELECT DISTINCT * FROM console_lines), parsed AS (
    SELECT log_id, line_no, regexp_extract(
        line_text,
        '(?s)^JobId: ([A-Za-z0-9-]+) \| Partition: ([0-9]{1,9}), AttemptNumber: ([0-9]{1,9}) '
        || '\| \*\*\* (?:(\[)(.*)\]|>>> ABORTED <<<) \*\*\*$',
        ['job', 'writer', 'attempt', 'bracket', 'body']
    ) AS found
    FROM lines
)
SELECT log_id, line_no, if(found.bracket = '[', 'row', 'abort') AS line_kind, found.job AS job_id,
       found.writer::INT AS partition_id, found.attempt::INT AS attempt_number,
       if(found.bracket = '[', found.body, NULL) AS row_text
FROM parsed WHERE found.job <> ''
