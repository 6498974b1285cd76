-- Rows the newest snapshot added or dropped against the one before it.
WITH files AS (
    SELECT snapshot_file, CASE WHEN length(snapshot_file) >= 12 THEN CASE WHEN regexp_full_match(substr(snapshot_file, length(snapshot_file) - 11, 8), '[0-9]{8}') AND substr(snapshot_file, length(snapshot_file) - 11, 8) >= '00010101' THEN CAST(try_strptime(substr(snapshot_file, length(snapshot_file) - 11, 8), '%Y%m%d') AS DATE) END END AS d
    FROM (SELECT DISTINCT snapshot_file FROM exclusion_rows)
    WHERE starts_with(snapshot_file, 'excl')
),
ordered AS (SELECT snapshot_file, d, row_number() OVER (ORDER BY d, snapshot_file) AS seq FROM files),
pair AS (SELECT max(seq) AS new_seq FROM ordered),
new_f AS (SELECT snapshot_file FROM ordered WHERE seq = (SELECT new_seq FROM pair)),
old_f AS (SELECT snapshot_file FROM ordered WHERE seq = (SELECT new_seq FROM pair) - 1),
t AS (
    SELECT coalesce(LASTNAME, '') AS LASTNAME, coalesce(FIRSTNAME, '') AS FIRSTNAME, coalesce(MIDNAME, '') AS MIDNAME, coalesce(BUSNAME, '') AS BUSNAME, coalesce(GENERAL, '') AS GENERAL, coalesce(SPECIALTY, '') AS SPECIALTY, coalesce(UPIN, '') AS UPIN, coalesce(NPI, '') AS NPI, coalesce(DOB, '') AS DOB, coalesce(ADDRESS, '') AS ADDRESS, coalesce(CITY, '') AS CITY, coalesce(STATE, '') AS STATE, coalesce(ZIP, '') AS ZIP, coalesce(EXCLTYPE, '') AS EXCLTYPE, coalesce(EXCLDATE, '') AS EXCLDATE, coalesce(REINDATE, '') AS REINDATE, coalesce(WAIVERDATE, '') AS WAIVERDATE, coalesce(WVRSTATE, '') AS WVRSTATE,
           count(*) FILTER (WHERE snapshot_file = (SELECT snapshot_file FROM new_f)) AS n_new,
           count(*) FILTER (WHERE snapshot_file = (SELECT snapshot_file FROM old_f)) AS n_old
    FROM exclusion_rows
    WHERE snapshot_file IN (SELECT snapshot_file FROM new_f UNION ALL SELECT snapshot_file FROM old_f)
    GROUP BY ALL
)
SELECT CASE WHEN n_new > n_old THEN 'added' ELSE 'removed' END AS change, LASTNAME, FIRSTNAME, MIDNAME, BUSNAME, GENERAL, SPECIALTY, UPIN, NPI, DOB, ADDRESS, CITY, STATE, ZIP, EXCLTYPE, EXCLDATE, REINDATE, WAIVERDATE, WVRSTATE, abs(n_new - n_old) AS copies
FROM t WHERE n_new <> n_old
