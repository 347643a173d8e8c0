-- Leaves out job_id and attempt_number, which differ from run to run.
WITH size AS (SELECT greatest(4, ceil(count(*) / 500000))::BIGINT AS writers FROM events),
assigned AS (
    SELECT *, (((event_id) % writers + writers) % writers)::INT AS partition_id
    FROM (SELECT *, (SELECT writers FROM size) AS writers FROM events)
)
SELECT * EXCLUDE (writers) FROM assigned
