-- Provider numbers in excl_20241115.csv that the newest snapshot no longer lists.
WITH files AS (
    SELECT snapshot_file, CASE WHEN length(snapshot_file) >= 12 THEN CASE WHEN regexp_full_match(substr(snapshot_file, length(snapshot_file) - 11, 8), '[0-9]{8}') AND substr(snapshot_file, length(snapshot_file) - 11, 8) >= '00010101' THEN CAST(try_strptime(substr(snapshot_file, length(snapshot_file) - 11, 8), '%Y%m%d') AS DATE) END END AS d
    FROM (SELECT DISTINCT snapshot_file FROM exclusion_rows)
    WHERE starts_with(snapshot_file, 'excl')
),
newest AS (SELECT snapshot_file, d FROM files ORDER BY d DESC, snapshot_file DESC LIMIT 1)
SELECT NPI AS npi, count(*) AS old_rows
FROM exclusion_rows
WHERE snapshot_file = 'excl_20241115.csv' AND NPI IS NOT NULL AND NPI NOT IN ('0000000000', '')
  AND NPI NOT IN (SELECT NPI FROM exclusion_rows WHERE snapshot_file = (SELECT snapshot_file FROM newest) AND NPI IS NOT NULL)
GROUP BY NPI
