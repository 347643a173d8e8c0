WITH lines AS (SELECT DISTINCT * FROM console_lines), parsed AS (
    SELECT *,
        regexp_extract(
            line_text,
            '^(Commiting|Aborting): JobId = ([A-Za-z0-9-]+), mode = ([A-Za-z]+) '
            || 'with the following ([0-9]{1,9}) commit messages$',
            ['verb', 'job', 'mode', 'declared']
        ) AS batch,
        regexp_extract(
            line_text,
            '^Commiting: queryId = ([A-Za-z0-9-]+), epochId = ([0-9]{1,9}), mode = ([A-Za-z]+)$',
            ['job', 'epoch', 'mode']
        ) AS stream,
        regexp_extract(line_text, '^CommitMessage\(([A-Za-z0-9-]+),([0-9]{1,9}),([0-9]{1,9})\)$', 1) AS receipt_job
    FROM lines
), headers AS (
    SELECT log_id, line_no, batch.job || stream.job AS job_id, nullif(stream.epoch, '')::BIGINT AS epoch_id,
           batch.mode || stream.mode AS write_mode, nullif(batch.declared, '')::INT AS declared_receipts, batch.verb
    FROM parsed WHERE job_id <> ''
), blocks AS (
    SELECT headers.*, count(*) FILTER (receipt_job = job_id) AS receipt_count,
           count(*) FILTER (line_text = 'null') AS null_receipts
    FROM parsed ASOF JOIN headers ON parsed.log_id = headers.log_id AND parsed.line_no >= headers.line_no
    GROUP BY ALL
)
SELECT * EXCLUDE (verb), if(verb = 'Aborting' OR null_receipts > 0, 'aborted', 'committed') AS decision FROM blocks
