-- Provider numbers whose authority keys changed from their previous listing.
WITH files AS (
    SELECT snapshot_file, CASE WHEN length(snapshot_file) >= 12 THEN CASE WHEN regexp_full_match(substr(snapshot_file, length(snapshot_file) - 11, 8), '[0-9]{8}') AND substr(snapshot_file, length(snapshot_file) - 11, 8) >= '00010101' THEN CAST(try_strptime(substr(snapshot_file, length(snapshot_file) - 11, 8), '%Y%m%d') AS DATE) END END AS d
    FROM (SELECT DISTINCT snapshot_file FROM exclusion_rows)
    WHERE starts_with(snapshot_file, 'excl')
),
ordered AS (SELECT snapshot_file, d, row_number() OVER (ORDER BY d, snapshot_file) AS seq FROM files),
keys AS (
    SELECT r.NPI AS npi, o.snapshot_file, o.seq, list_sort(list_distinct(list(coalesce(r.EXCLTYPE, '')))) AS new_keys
    FROM exclusion_rows r JOIN ordered o ON r.snapshot_file = o.snapshot_file
    WHERE r.NPI IS NOT NULL AND r.NPI NOT IN ('0000000000', '')
    GROUP BY r.NPI, o.snapshot_file, o.seq
),
paired AS (
    SELECT npi, snapshot_file,
           lag(snapshot_file) OVER (PARTITION BY npi ORDER BY seq) AS previous_file,
           lag(new_keys) OVER (PARTITION BY npi ORDER BY seq) AS old_keys,
           new_keys
    FROM keys
)
SELECT * FROM paired WHERE previous_file IS NOT NULL AND old_keys <> new_keys
