-- Each unbroken run of snapshots listing a distinct row.
WITH files AS (
    SELECT snapshot_file, CASE WHEN length(snapshot_file) >= 12 THEN CASE WHEN regexp_full_match(substr(snapshot_file, length(snapshot_file) - 11, 8), '[0-9]{8}') AND substr(snapshot_file, length(snapshot_file) - 11, 8) >= '00010101' THEN CAST(try_strptime(substr(snapshot_file, length(snapshot_file) - 11, 8), '%Y%m%d') AS DATE) END END AS d
    FROM (SELECT DISTINCT snapshot_file FROM exclusion_rows)
    WHERE starts_with(snapshot_file, 'excl')
),
ordered AS (SELECT snapshot_file, d, row_number() OVER (ORDER BY d, snapshot_file) AS seq FROM files),
present AS (
    SELECT DISTINCT coalesce(r.LASTNAME, '') AS LASTNAME, coalesce(r.FIRSTNAME, '') AS FIRSTNAME, coalesce(r.MIDNAME, '') AS MIDNAME, coalesce(r.BUSNAME, '') AS BUSNAME, coalesce(r.GENERAL, '') AS GENERAL, coalesce(r.SPECIALTY, '') AS SPECIALTY, coalesce(r.UPIN, '') AS UPIN, coalesce(r.NPI, '') AS NPI, coalesce(r.DOB, '') AS DOB, coalesce(r.ADDRESS, '') AS ADDRESS, coalesce(r.CITY, '') AS CITY, coalesce(r.STATE, '') AS STATE, coalesce(r.ZIP, '') AS ZIP, coalesce(r.EXCLTYPE, '') AS EXCLTYPE, coalesce(r.EXCLDATE, '') AS EXCLDATE, coalesce(r.REINDATE, '') AS REINDATE, coalesce(r.WAIVERDATE, '') AS WAIVERDATE, coalesce(r.WVRSTATE, '') AS WVRSTATE, o.seq
    FROM exclusion_rows r JOIN ordered o ON r.snapshot_file = o.snapshot_file
),
runs AS (
    SELECT *, seq - row_number() OVER (PARTITION BY LASTNAME, FIRSTNAME, MIDNAME, BUSNAME, GENERAL, SPECIALTY, UPIN, NPI, DOB, ADDRESS, CITY, STATE, ZIP, EXCLTYPE, EXCLDATE, REINDATE, WAIVERDATE, WVRSTATE ORDER BY seq) AS grp FROM present
),
spans AS (
    SELECT LASTNAME, FIRSTNAME, MIDNAME, BUSNAME, GENERAL, SPECIALTY, UPIN, NPI, DOB, ADDRESS, CITY, STATE, ZIP, EXCLTYPE, EXCLDATE, REINDATE, WAIVERDATE, WVRSTATE, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS snapshots FROM runs GROUP BY LASTNAME, FIRSTNAME, MIDNAME, BUSNAME, GENERAL, SPECIALTY, UPIN, NPI, DOB, ADDRESS, CITY, STATE, ZIP, EXCLTYPE, EXCLDATE, REINDATE, WAIVERDATE, WVRSTATE, grp
)
SELECT s.LASTNAME, s.FIRSTNAME, s.MIDNAME, s.BUSNAME, s.GENERAL, s.SPECIALTY, s.UPIN, s.NPI, s.DOB, s.ADDRESS, s.CITY, s.STATE, s.ZIP, s.EXCLTYPE, s.EXCLDATE, s.REINDATE, s.WAIVERDATE, s.WVRSTATE, f.d AS valid_from, nx.d AS valid_to, s.snapshots
FROM spans s
JOIN ordered f ON f.seq = s.first_seq
LEFT JOIN ordered nx ON nx.seq = s.last_seq + 1
