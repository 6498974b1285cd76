-- Days from recorded reinstatement dates to the removal of the provider number, per authority.
WITH authorities AS (
    SELECT split_part(line, chr(9), 1) AS ssa_num, regexp_replace(split_part(line, chr(9), 1), '[^0-9a-zA-Z]', '', 'g') AS excltype
    FROM authority_lines
),
files AS (
    SELECT snapshot_file, CAST(strptime(substr(snapshot_file, length(snapshot_file) - 11, 8), '%Y%m%d') AS DATE) AS d,
           row_number() OVER (ORDER BY substr(snapshot_file, length(snapshot_file) - 11, 8), snapshot_file) AS n
    FROM (SELECT DISTINCT snapshot_file FROM exclusion_rows WHERE starts_with(snapshot_file, 'excl'))
),
listed AS (
    SELECT DISTINCT r.NPI, f.n, coalesce(r.EXCLTYPE, '') AS excltype, r.REINDATE
    FROM exclusion_rows r JOIN files f USING (snapshot_file)
    WHERE r.NPI NOT IN ('', '0000000000')
),
lags AS (
    SELECT DISTINCT l.NPI, l.n, a.ssa_num, l.REINDATE, f.d - CAST(try_strptime(l.REINDATE, '%Y%m%d') AS DATE) AS lag
    FROM listed l JOIN files f ON f.n = l.n + 1 LEFT JOIN authorities a ON l.excltype = a.excltype
    WHERE regexp_full_match(l.REINDATE, '[0-9]{8}') AND l.REINDATE >= '00010101' AND try_strptime(l.REINDATE, '%Y%m%d') IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM listed k WHERE k.NPI = l.NPI AND k.n = l.n + 1)
)
SELECT ssa_num, count(*) AS lags, min(lag) AS min_days, quantile_disc(lag, 0.25) AS p25_days, quantile_disc(lag, 0.5) AS median_days,
       quantile_disc(lag, 0.75) AS p75_days, max(lag) AS max_days
FROM lags GROUP BY ssa_num
