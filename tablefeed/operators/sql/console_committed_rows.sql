WITH lines AS (SELECT DISTINCT * FROM console_lines), parsed AS (
    SELECT *,
        regexp_extract(
            line_text,
            '^(Commiting|Aborting): JobId = ([A-Za-z0-9-]+), mode = ([A-Za-z]+) '
            || 'with the following ([0-9]{1,9}) commit messages$',
            ['verb', 'job']
        ) AS header,
        regexp_extract(
            line_text, '^CommitMessage\(([A-Za-z0-9-]+),([0-9]{1,9}),([0-9]{1,9})\)$', ['job', 'writer', 'attempt']
        ) AS receipt,
        regexp_extract(
            line_text,
            '(?s)^JobId: ([A-Za-z0-9-]+) \| Partition: ([0-9]{1,9}), AttemptNumber: ([0-9]{1,9}) '
            || '\| \*\*\* \[(.*)\] \*\*\*$',
            ['job', 'writer', 'attempt', 'body']
        ) AS printed
    FROM lines
), committed AS (
    SELECT header.job AS job_id FROM parsed WHERE header.verb = 'Commiting'
    EXCEPT
    SELECT header.job FROM parsed WHERE header.verb = 'Aborting'
), accepted AS (
    SELECT DISTINCT receipt.job AS job_id, try_cast(receipt.writer AS INT) AS partition_id,
           try_cast(receipt.attempt AS INT) AS attempt_number
    FROM parsed WHERE receipt.job IN (FROM committed)
)
SELECT log_id, line_no, job_id, partition_id, attempt_number, printed.body AS row_text
FROM parsed JOIN accepted
    ON job_id = printed.job AND partition_id = try_cast(printed.writer AS INT)
    AND attempt_number = try_cast(printed.attempt AS INT)
