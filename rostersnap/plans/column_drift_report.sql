-- Every column of every snapshot against all earlier snapshots.
WITH files AS (
    SELECT snapshot_file, row_number() OVER (ORDER BY substr(snapshot_file, length(snapshot_file) - 11, 8), snapshot_file) AS n
    FROM (SELECT DISTINCT snapshot_file FROM exclusion_rows WHERE starts_with(snapshot_file, 'excl'))
),
texts AS (
    SELECT snapshot_file, column_name, value
    FROM (SELECT snapshot_file, coalesce(CAST(COLUMNS(* EXCLUDE snapshot_file) AS VARCHAR), '') FROM exclusion_rows)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE snapshot_file)))
),
first_seen AS (SELECT column_name, value, min(n) AS n FROM texts JOIN files USING (snapshot_file) GROUP BY ALL)
SELECT t.snapshot_file, t.column_name, count(*) FILTER (WHERE t.value != '') AS filled,
       count(DISTINCT t.value) FILTER (WHERE t.value != '') AS distinct_values,
       count(DISTINCT t.value) FILTER (WHERE t.value != '' AND s.n = f.n) AS new_values,
       CAST(max(length(t.value)) AS INTEGER) AS max_length
FROM texts t JOIN files f USING (snapshot_file) JOIN first_seen s ON s.column_name = t.column_name AND s.value = t.value
GROUP BY t.snapshot_file, t.column_name
