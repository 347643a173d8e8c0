SELECT write_no, write_mode, outcome,
       (SELECT count(*) FROM events WHERE list_contains(visible_types, event_type)) AS row_count
FROM (VALUES
    (1, 'errorifexists', 'written', ['click']),
    (2, 'append', 'written', ['click', 'view']),
    (3, 'ignore', 'skipped', ['click', 'view']),
    (4, 'overwrite', 'written', ['purchase']),
    (5, 'errorifexists', 'refused', ['purchase'])
) AS writes(write_no, write_mode, outcome, visible_types)
