-- Per snapshot, the exclusions it lists first and how long after their effective date.
WITH files AS (
    SELECT snapshot_file, CASE WHEN length(snapshot_file) >= 12 THEN CASE WHEN regexp_full_match(substr(snapshot_file, length(snapshot_file) - 11, 8), '[0-9]{8}') AND substr(snapshot_file, length(snapshot_file) - 11, 8) >= '00010101' THEN CAST(try_strptime(substr(snapshot_file, length(snapshot_file) - 11, 8), '%Y%m%d') AS DATE) END END AS d
    FROM (SELECT DISTINCT snapshot_file FROM exclusion_rows)
    WHERE starts_with(snapshot_file, 'excl')
),
ordered AS (SELECT snapshot_file, d, row_number() OVER (ORDER BY d, snapshot_file) AS seq FROM files),
pairs AS (
    SELECT r.NPI, CASE WHEN regexp_full_match(r.EXCLDATE, '[0-9]{8}') AND r.EXCLDATE >= '00010101' THEN CAST(try_strptime(r.EXCLDATE, '%Y%m%d') AS DATE) END AS eff, min(o.seq) AS seq
    FROM exclusion_rows r JOIN ordered o ON r.snapshot_file = o.snapshot_file
    WHERE r.NPI IS NOT NULL AND r.NPI NOT IN ('0000000000', '') AND (CASE WHEN regexp_full_match(r.EXCLDATE, '[0-9]{8}') AND r.EXCLDATE >= '00010101' THEN CAST(try_strptime(r.EXCLDATE, '%Y%m%d') AS DATE) END) IS NOT NULL
    GROUP BY r.NPI, eff
),
lags AS (SELECT o.snapshot_file, o.d, datediff('day', p.eff, o.d) AS lag FROM pairs p JOIN ordered o ON o.seq = p.seq)
SELECT snapshot_file, d AS snapshot_date, count(*) AS new_exclusions,
       count(*) FILTER (WHERE lag < 0) AS listed_early,
       count(*) FILTER (WHERE lag BETWEEN 0 AND 45) AS listed_on_time,
       count(*) FILTER (WHERE lag > 45) AS listed_late,
       CAST(min(lag) AS INTEGER) AS min_lag_days, CAST(max(lag) AS INTEGER) AS max_lag_days, avg(lag) AS avg_lag_days
FROM lags GROUP BY snapshot_file, d
