-- Leaves out the provenance columns, which differ from run to run.
SELECT * FROM feed_records
