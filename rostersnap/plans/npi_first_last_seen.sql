-- Per provider number: first and last snapshot date, count, and presence in the newest.
WITH files AS (
    SELECT snapshot_file, CASE WHEN length(snapshot_file) >= 12 THEN CASE WHEN regexp_full_match(substr(snapshot_file, length(snapshot_file) - 11, 8), '[0-9]{8}') AND substr(snapshot_file, length(snapshot_file) - 11, 8) >= '00010101' THEN CAST(try_strptime(substr(snapshot_file, length(snapshot_file) - 11, 8), '%Y%m%d') AS DATE) END END AS d
    FROM (SELECT DISTINCT snapshot_file FROM exclusion_rows)
    WHERE starts_with(snapshot_file, 'excl')
),
newest AS (SELECT snapshot_file, d FROM files ORDER BY d DESC, snapshot_file DESC LIMIT 1)
SELECT r.NPI AS npi, min(f.d) AS first_seen, max(f.d) AS last_seen, count(DISTINCT r.snapshot_file) AS files,
       bool_or(r.snapshot_file = (SELECT snapshot_file FROM newest)) AS in_latest
FROM exclusion_rows r JOIN files f ON r.snapshot_file = f.snapshot_file
WHERE r.NPI IS NOT NULL AND r.NPI NOT IN ('0000000000', '')
GROUP BY r.NPI
