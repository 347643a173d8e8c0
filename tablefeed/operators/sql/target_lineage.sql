WITH RECURSIVE links AS (
    SELECT DISTINCT input_path, target_path FROM write_jobs WHERE input_path IS NOT NULL
), reached(upstream_path, downstream_path, hops) USING KEY (upstream_path, downstream_path) AS (
    SELECT input_path, target_path, 1 FROM links
    UNION ALL
    SELECT DISTINCT step.upstream_path, target_path, step.hops + 1
    FROM reached AS step JOIN links ON input_path = step.downstream_path
    ANTI JOIN recurring.reached AS known ON known.upstream_path = step.upstream_path
        AND known.downstream_path = target_path
)
SELECT * FROM reached WHERE upstream_path <> downstream_path
