-- Per month end, the newest snapshot dated on or before it.
WITH objects AS (
    SELECT split_part(substr(path, length('/landing/excl_src/') + 1), '/', 1) AS snapshot_name, size_bytes, modified_at
    FROM snapshot_files
    WHERE starts_with(path, '/landing/excl_src/')
),
catalog AS (
    SELECT snapshot_name, CASE WHEN length(snapshot_name) >= 12 THEN CASE WHEN regexp_full_match(substr(snapshot_name, length(snapshot_name) - 11, 8), '[0-9]{8}') AND substr(snapshot_name, length(snapshot_name) - 11, 8) >= '00010101' THEN CAST(try_strptime(substr(snapshot_name, length(snapshot_name) - 11, 8), '%Y%m%d') AS DATE) END END AS snapshot_date, sum(size_bytes) AS total_bytes
    FROM objects WHERE starts_with(snapshot_name, 'excl') GROUP BY snapshot_name
),
ends AS (SELECT CAST(last_day(CAST(m AS DATE)) AS DATE) AS as_of FROM range(DATE '2021-12-01', DATE '2025-02-01', INTERVAL 1 MONTH) t(m)),
best AS (
    SELECT e.as_of, max(struct_pack(d := c.snapshot_date, n := c.snapshot_name)) AS b
    FROM ends e JOIN catalog c ON c.snapshot_date <= e.as_of
    GROUP BY e.as_of
)
SELECT as_of, b.n AS snapshot_name, b.d AS snapshot_date FROM best
