-- Rows added and removed by every snapshot against the previous one.
WITH files AS (
    SELECT snapshot_file, CASE WHEN length(snapshot_file) >= 12 THEN CASE WHEN regexp_full_match(substr(snapshot_file, length(snapshot_file) - 11, 8), '[0-9]{8}') AND substr(snapshot_file, length(snapshot_file) - 11, 8) >= '00010101' THEN CAST(try_strptime(substr(snapshot_file, length(snapshot_file) - 11, 8), '%Y%m%d') AS DATE) END END AS d
    FROM (SELECT DISTINCT snapshot_file FROM exclusion_rows)
    WHERE starts_with(snapshot_file, 'excl')
),
ordered AS (SELECT snapshot_file, d, row_number() OVER (ORDER BY d, snapshot_file) AS seq FROM files),
counts AS (SELECT snapshot_file, coalesce(LASTNAME, '') AS LASTNAME, coalesce(FIRSTNAME, '') AS FIRSTNAME, coalesce(MIDNAME, '') AS MIDNAME, coalesce(BUSNAME, '') AS BUSNAME, coalesce(GENERAL, '') AS GENERAL, coalesce(SPECIALTY, '') AS SPECIALTY, coalesce(UPIN, '') AS UPIN, coalesce(NPI, '') AS NPI, coalesce(DOB, '') AS DOB, coalesce(ADDRESS, '') AS ADDRESS, coalesce(CITY, '') AS CITY, coalesce(STATE, '') AS STATE, coalesce(ZIP, '') AS ZIP, coalesce(EXCLTYPE, '') AS EXCLTYPE, coalesce(EXCLDATE, '') AS EXCLDATE, coalesce(REINDATE, '') AS REINDATE, coalesce(WAIVERDATE, '') AS WAIVERDATE, coalesce(WVRSTATE, '') AS WVRSTATE, count(*) AS c FROM exclusion_rows GROUP BY ALL),
pairs AS (SELECT cur.snapshot_file AS cur, prev.snapshot_file AS prev FROM ordered cur JOIN ordered prev ON prev.seq = cur.seq - 1),
per_tuple AS (
    SELECT p.cur, p.prev, t.LASTNAME, t.FIRSTNAME, t.MIDNAME, t.BUSNAME, t.GENERAL, t.SPECIALTY, t.UPIN, t.NPI, t.DOB, t.ADDRESS, t.CITY, t.STATE, t.ZIP, t.EXCLTYPE, t.EXCLDATE, t.REINDATE, t.WAIVERDATE, t.WVRSTATE,
           sum(CASE WHEN t.snapshot_file = p.cur THEN t.c ELSE 0 END) AS nc,
           sum(CASE WHEN t.snapshot_file = p.prev THEN t.c ELSE 0 END) AS np
    FROM pairs p JOIN counts t ON t.snapshot_file = p.cur OR t.snapshot_file = p.prev
    GROUP BY ALL
)
SELECT cur AS snapshot_file, prev AS previous_file, CAST(sum(nc) AS BIGINT) AS rows,
       CAST(sum(greatest(nc - np, 0)) AS BIGINT) AS added, CAST(sum(greatest(np - nc, 0)) AS BIGINT) AS removed
FROM per_tuple GROUP BY cur, prev
