-- Rows per landed snapshot, equal to its stored rows.
SELECT snapshot_file, count(*) AS row_count FROM exclusion_rows GROUP BY snapshot_file
