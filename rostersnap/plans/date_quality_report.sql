-- Per date column of the newest snapshot: valid, blank, zero and invalid counts.
WITH files AS (
    SELECT snapshot_file, CASE WHEN length(snapshot_file) >= 12 THEN CASE WHEN regexp_full_match(substr(snapshot_file, length(snapshot_file) - 11, 8), '[0-9]{8}') AND substr(snapshot_file, length(snapshot_file) - 11, 8) >= '00010101' THEN CAST(try_strptime(substr(snapshot_file, length(snapshot_file) - 11, 8), '%Y%m%d') AS DATE) END END AS d
    FROM (SELECT DISTINCT snapshot_file FROM exclusion_rows)
    WHERE starts_with(snapshot_file, 'excl')
),
newest AS (SELECT snapshot_file, d FROM files ORDER BY d DESC, snapshot_file DESC LIMIT 1),
nrows AS (SELECT r.* FROM exclusion_rows r JOIN newest n ON r.snapshot_file = n.snapshot_file)
SELECT 'dob' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE (CASE WHEN regexp_full_match(coalesce(DOB, ''), '[0-9]{8}') AND coalesce(DOB, '') >= '00010101' THEN CAST(try_strptime(coalesce(DOB, ''), '%Y%m%d') AS DATE) END) IS NOT NULL) AS valid,
       count(*) FILTER (WHERE coalesce(DOB, '') = '') AS blank,
       count(*) FILTER (WHERE coalesce(DOB, '') = '00000000') AS zeros,
       count(*) FILTER (WHERE (CASE WHEN regexp_full_match(coalesce(DOB, ''), '[0-9]{8}') AND coalesce(DOB, '') >= '00010101' THEN CAST(try_strptime(coalesce(DOB, ''), '%Y%m%d') AS DATE) END) IS NULL AND coalesce(DOB, '') NOT IN ('', '00000000')) AS invalid
FROM nrows
UNION ALL
SELECT 'excldate' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE (CASE WHEN regexp_full_match(coalesce(EXCLDATE, ''), '[0-9]{8}') AND coalesce(EXCLDATE, '') >= '00010101' THEN CAST(try_strptime(coalesce(EXCLDATE, ''), '%Y%m%d') AS DATE) END) IS NOT NULL) AS valid,
       count(*) FILTER (WHERE coalesce(EXCLDATE, '') = '') AS blank,
       count(*) FILTER (WHERE coalesce(EXCLDATE, '') = '00000000') AS zeros,
       count(*) FILTER (WHERE (CASE WHEN regexp_full_match(coalesce(EXCLDATE, ''), '[0-9]{8}') AND coalesce(EXCLDATE, '') >= '00010101' THEN CAST(try_strptime(coalesce(EXCLDATE, ''), '%Y%m%d') AS DATE) END) IS NULL AND coalesce(EXCLDATE, '') NOT IN ('', '00000000')) AS invalid
FROM nrows
UNION ALL
SELECT 'reindate' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE (CASE WHEN regexp_full_match(coalesce(REINDATE, ''), '[0-9]{8}') AND coalesce(REINDATE, '') >= '00010101' THEN CAST(try_strptime(coalesce(REINDATE, ''), '%Y%m%d') AS DATE) END) IS NOT NULL) AS valid,
       count(*) FILTER (WHERE coalesce(REINDATE, '') = '') AS blank,
       count(*) FILTER (WHERE coalesce(REINDATE, '') = '00000000') AS zeros,
       count(*) FILTER (WHERE (CASE WHEN regexp_full_match(coalesce(REINDATE, ''), '[0-9]{8}') AND coalesce(REINDATE, '') >= '00010101' THEN CAST(try_strptime(coalesce(REINDATE, ''), '%Y%m%d') AS DATE) END) IS NULL AND coalesce(REINDATE, '') NOT IN ('', '00000000')) AS invalid
FROM nrows
UNION ALL
SELECT 'waiverdate' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE (CASE WHEN regexp_full_match(coalesce(WAIVERDATE, ''), '[0-9]{8}') AND coalesce(WAIVERDATE, '') >= '00010101' THEN CAST(try_strptime(coalesce(WAIVERDATE, ''), '%Y%m%d') AS DATE) END) IS NOT NULL) AS valid,
       count(*) FILTER (WHERE coalesce(WAIVERDATE, '') = '') AS blank,
       count(*) FILTER (WHERE coalesce(WAIVERDATE, '') = '00000000') AS zeros,
       count(*) FILTER (WHERE (CASE WHEN regexp_full_match(coalesce(WAIVERDATE, ''), '[0-9]{8}') AND coalesce(WAIVERDATE, '') >= '00010101' THEN CAST(try_strptime(coalesce(WAIVERDATE, ''), '%Y%m%d') AS DATE) END) IS NULL AND coalesce(WAIVERDATE, '') NOT IN ('', '00000000')) AS invalid
FROM nrows
UNION ALL
SELECT 'wvrstate' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE (CASE WHEN regexp_full_match(coalesce(WVRSTATE, ''), '[0-9]{8}') AND coalesce(WVRSTATE, '') >= '00010101' THEN CAST(try_strptime(coalesce(WVRSTATE, ''), '%Y%m%d') AS DATE) END) IS NOT NULL) AS valid,
       count(*) FILTER (WHERE coalesce(WVRSTATE, '') = '') AS blank,
       count(*) FILTER (WHERE coalesce(WVRSTATE, '') = '00000000') AS zeros,
       count(*) FILTER (WHERE (CASE WHEN regexp_full_match(coalesce(WVRSTATE, ''), '[0-9]{8}') AND coalesce(WVRSTATE, '') >= '00010101' THEN CAST(try_strptime(coalesce(WVRSTATE, ''), '%Y%m%d') AS DATE) END) IS NULL AND coalesce(WVRSTATE, '') NOT IN ('', '00000000')) AS invalid
FROM nrows
