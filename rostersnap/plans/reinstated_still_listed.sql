-- Per dated snapshot: rows still listed after their reinstatement date, and rows with one still ahead.
WITH f AS (
    SELECT snapshot_file, CASE WHEN length(snapshot_file) >= 12 THEN CASE WHEN regexp_full_match(substr(snapshot_file, length(snapshot_file) - 11, 8), '[0-9]{8}') AND substr(snapshot_file, length(snapshot_file) - 11, 8) >= '00010101' THEN CAST(try_strptime(substr(snapshot_file, length(snapshot_file) - 11, 8), '%Y%m%d') AS DATE) END END AS d, CASE WHEN regexp_full_match(coalesce(REINDATE, ''), '[0-9]{8}') AND coalesce(REINDATE, '') >= '00010101' THEN CAST(try_strptime(coalesce(REINDATE, ''), '%Y%m%d') AS DATE) END AS rein
    FROM exclusion_rows WHERE starts_with(snapshot_file, 'excl')
)
SELECT snapshot_file, d AS snapshot_date, count(*) AS rows,
       count(*) FILTER (WHERE rein <= d) AS reinstated_rows,
       count(*) FILTER (WHERE rein > d) AS scheduled_rows
FROM f WHERE d IS NOT NULL GROUP BY snapshot_file, d
