-- Values of the waiver-state column across 'excl' snapshots.
SELECT coalesce(WVRSTATE, '') AS wvrstate, count(*) AS rows,
       regexp_full_match(coalesce(WVRSTATE, ''), '[A-Z]{2}') AS is_state_code,
       (CASE WHEN regexp_full_match(coalesce(WVRSTATE, ''), '[0-9]{8}') AND coalesce(WVRSTATE, '') >= '00010101' THEN CAST(try_strptime(coalesce(WVRSTATE, ''), '%Y%m%d') AS DATE) END) IS NOT NULL AS is_date
FROM exclusion_rows WHERE starts_with(snapshot_file, 'excl') GROUP BY 1
