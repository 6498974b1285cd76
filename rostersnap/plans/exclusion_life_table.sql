-- Listed days and removals of exclusions per authority and full year since they took effect, counted day by day.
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
    SELECT DISTINCT r.NPI, CAST(try_strptime(r.EXCLDATE, '%Y%m%d') AS DATE) AS since, coalesce(r.EXCLTYPE, '') AS excltype, f.n
    FROM exclusion_rows r JOIN files f USING (snapshot_file)
    WHERE r.NPI NOT IN ('', '0000000000') AND regexp_full_match(r.EXCLDATE, '[0-9]{8}') AND r.EXCLDATE >= '00010101'
      AND try_strptime(r.EXCLDATE, '%Y%m%d') IS NOT NULL
),
spans AS (SELECT NPI, since, min(n) AS a, max(n) AS b FROM listed GROUP BY ALL),
lives AS (
    SELECT DISTINCT s.NPI, s.since, t.ssa_num, f.d AS first_day, coalesce(g.d, l.d) - 1 AS last_day, g.d IS NOT NULL AS removed
    FROM spans s JOIN listed k ON k.NPI = s.NPI AND k.since = s.since AND k.n = s.b LEFT JOIN authorities t ON t.excltype = k.excltype
    JOIN files f ON f.n = s.a JOIN files l ON l.n = s.b LEFT JOIN files g ON g.n = s.b + 1
),
days AS (
    SELECT *, unnest(range(greatest(first_day - since, 0), last_day - since + 1)) AS age FROM lives WHERE last_day >= greatest(first_day, since)
)
SELECT ssa_num, CAST(age // 365 AS INTEGER) AS full_years, count(DISTINCT (NPI, since)) AS exclusions, count(*) AS listed_days,
       count(*) FILTER (WHERE removed AND age = last_day - since) AS removals,
       365.0 * count(*) FILTER (WHERE removed AND age = last_day - since) / count(*) AS yearly_rate
FROM days GROUP BY ssa_num, age // 365
