SELECT feed_records.*, write_no, run_no
FROM feed_records
JOIN (VALUES (0, 1, 1), (1, 3, 1), (2, 4, 2), (3, 5, 2)) AS writes(remainder, write_no, run_no)
    ON remainder = (row_offset % 4 + 4) % 4
