-- The snapshot a publish run would choose.
WITH objects AS (
    SELECT split_part(substr(path, length('/landing/excl_src/') + 1), '/', 1) AS snapshot_name, size_bytes, modified_at
    FROM snapshot_files
    WHERE starts_with(path, '/landing/excl_src/')
),
catalog AS (
    SELECT snapshot_name, CASE WHEN length(snapshot_name) >= 12 THEN CASE WHEN regexp_full_match(substr(snapshot_name, length(snapshot_name) - 11, 8), '[0-9]{8}') AND substr(snapshot_name, length(snapshot_name) - 11, 8) >= '00010101' THEN CAST(try_strptime(substr(snapshot_name, length(snapshot_name) - 11, 8), '%Y%m%d') AS DATE) END END AS snapshot_date, sum(size_bytes) AS total_bytes
    FROM objects WHERE starts_with(snapshot_name, 'excl') GROUP BY snapshot_name
)
SELECT snapshot_name, snapshot_date FROM catalog ORDER BY snapshot_date DESC, snapshot_name DESC LIMIT 1
