-- Rows of the newest snapshot per state code, trimmed and upper-cased.
WITH files AS (
    SELECT snapshot_file, CASE WHEN length(snapshot_file) >= 12 THEN CASE WHEN regexp_full_match(substr(snapshot_file, length(snapshot_file) - 11, 8), '[0-9]{8}') AND substr(snapshot_file, length(snapshot_file) - 11, 8) >= '00010101' THEN CAST(try_strptime(substr(snapshot_file, length(snapshot_file) - 11, 8), '%Y%m%d') AS DATE) END END AS d
    FROM (SELECT DISTINCT snapshot_file FROM exclusion_rows)
    WHERE starts_with(snapshot_file, 'excl')
),
newest AS (SELECT snapshot_file, d FROM files ORDER BY d DESC, snapshot_file DESC LIMIT 1),
nrows AS (SELECT r.* FROM exclusion_rows r JOIN newest n ON r.snapshot_file = n.snapshot_file)
SELECT upper(trim(coalesce(STATE, ''))) AS state, count(*) AS rows,
       count(DISTINCT coalesce(STATE, '')) AS raw_variants,
       count(DISTINCT coalesce(NPI, '')) FILTER (WHERE coalesce(NPI, '') NOT IN ('0000000000', '')) AS distinct_npis
FROM nrows GROUP BY 1
