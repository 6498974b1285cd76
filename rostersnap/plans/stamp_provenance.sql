-- Every stored row stamped with the date in its snapshot file name.
SELECT *, CAST(CASE WHEN length(snapshot_file) >= 12 THEN CASE WHEN regexp_full_match(substr(snapshot_file, length(snapshot_file) - 11, 8), '[0-9]{8}') AND substr(snapshot_file, length(snapshot_file) - 11, 8) >= '00010101' THEN CAST(try_strptime(substr(snapshot_file, length(snapshot_file) - 11, 8), '%Y%m%d') AS DATE) END END AS TIMESTAMP) AS _input_file_date
FROM exclusion_rows
