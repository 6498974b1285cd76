-- Per landed entry: objects, bytes, last write, date and problem.
WITH objects AS (
    SELECT split_part(substr(path, length('/landing/excl_src/') + 1), '/', 1) AS snapshot_name, size_bytes, modified_at
    FROM snapshot_files
    WHERE starts_with(path, '/landing/excl_src/')
)
SELECT snapshot_name,
       count(*) AS object_count,
       CAST(sum(size_bytes) AS BIGINT) AS total_bytes,
       max(modified_at) AS last_modified,
       CASE WHEN length(snapshot_name) >= 12 THEN CASE WHEN regexp_full_match(substr(snapshot_name, length(snapshot_name) - 11, 8), '[0-9]{8}') AND substr(snapshot_name, length(snapshot_name) - 11, 8) >= '00010101' THEN CAST(try_strptime(substr(snapshot_name, length(snapshot_name) - 11, 8), '%Y%m%d') AS DATE) END END AS snapshot_date,
       CASE WHEN NOT starts_with(snapshot_name, 'excl') THEN 'other_prefix'
            WHEN (CASE WHEN length(snapshot_name) >= 12 THEN CASE WHEN regexp_full_match(substr(snapshot_name, length(snapshot_name) - 11, 8), '[0-9]{8}') AND substr(snapshot_name, length(snapshot_name) - 11, 8) >= '00010101' THEN CAST(try_strptime(substr(snapshot_name, length(snapshot_name) - 11, 8), '%Y%m%d') AS DATE) END END) IS NULL THEN 'no_date'
            WHEN sum(size_bytes) = 0 THEN 'empty' END AS problem
FROM objects GROUP BY snapshot_name
