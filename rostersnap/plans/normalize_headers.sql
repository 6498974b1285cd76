-- Raw header cells with their published names.
SELECT CAST(column_index - 1 AS INTEGER) AS position,
       column_name AS raw_name,
       regexp_replace(replace(lower(column_name), ' ', '_'), '[^\p{L}\p{N}_]+', '', 'g') AS clean_name
FROM duckdb_columns()
WHERE table_name = 'exclusion_rows' AND column_name <> 'snapshot_file'
