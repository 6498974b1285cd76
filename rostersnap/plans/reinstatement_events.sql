-- Each exit of a provider number from the list, with the reinstatement date of its last listing.
WITH files AS (
    SELECT snapshot_file, CASE WHEN length(snapshot_file) >= 12 THEN CASE WHEN regexp_full_match(substr(snapshot_file, length(snapshot_file) - 11, 8), '[0-9]{8}') AND substr(snapshot_file, length(snapshot_file) - 11, 8) >= '00010101' THEN CAST(try_strptime(substr(snapshot_file, length(snapshot_file) - 11, 8), '%Y%m%d') AS DATE) END END AS d
    FROM (SELECT DISTINCT snapshot_file FROM exclusion_rows)
    WHERE starts_with(snapshot_file, 'excl')
),
ordered AS (SELECT snapshot_file, d, row_number() OVER (ORDER BY d, snapshot_file) AS seq FROM files),
per AS (
    SELECT r.NPI AS npi, o.snapshot_file, o.seq, max(CASE WHEN regexp_full_match(r.REINDATE, '[0-9]{8}') AND r.REINDATE >= '00010101' THEN CAST(try_strptime(r.REINDATE, '%Y%m%d') AS DATE) END) AS last_reindate
    FROM exclusion_rows r JOIN ordered o ON r.snapshot_file = o.snapshot_file
    WHERE r.NPI IS NOT NULL AND r.NPI NOT IN ('0000000000', '')
    GROUP BY r.NPI, o.snapshot_file, o.seq
),
nxt AS (SELECT *, lead(seq) OVER (PARTITION BY npi ORDER BY seq) AS next_seen FROM per)
SELECT n.npi, n.snapshot_file AS last_listed_in, g.snapshot_file AS removed_in, n.last_reindate,
       coalesce(n.last_reindate <= g.d, false) AS reinstated_by_removal
FROM nxt n JOIN ordered g ON g.seq = n.seq + 1
WHERE n.next_seen IS NULL OR n.next_seen > n.seq + 1
