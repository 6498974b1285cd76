-- Authority keys of the newest snapshot, their rows and whether they match.
WITH authorities AS (
    SELECT split_part(line, chr(9), 1) AS ssa_num,
           split_part(line, chr(9), 2) AS "42_usc_num",
           split_part(line, chr(9), 3) AS excl_description,
           regexp_replace(split_part(line, chr(9), 1), '[^0-9a-zA-Z]', '', 'g') AS excltype
    FROM authority_lines
),
files AS (
    SELECT snapshot_file, CASE WHEN length(snapshot_file) >= 12 THEN CASE WHEN regexp_full_match(substr(snapshot_file, length(snapshot_file) - 11, 8), '[0-9]{8}') AND substr(snapshot_file, length(snapshot_file) - 11, 8) >= '00010101' THEN CAST(try_strptime(substr(snapshot_file, length(snapshot_file) - 11, 8), '%Y%m%d') AS DATE) END END AS d
    FROM (SELECT DISTINCT snapshot_file FROM exclusion_rows)
    WHERE starts_with(snapshot_file, 'excl')
),
newest AS (SELECT snapshot_file, d FROM files ORDER BY d DESC, snapshot_file DESC LIMIT 1),
nrows AS (SELECT r.* FROM exclusion_rows r JOIN newest n ON r.snapshot_file = n.snapshot_file)
SELECT coalesce(EXCLTYPE, '') AS excltype, count(*) AS rows,
       coalesce(EXCLTYPE, '') IN (SELECT excltype FROM authorities) AS matched
FROM nrows GROUP BY 1
