-- Newest 'excl' snapshot, cleaned, enriched and stamped, from the stored rows.
WITH authorities AS (
    SELECT split_part(line, chr(9), 1) AS ssa_num,
           split_part(line, chr(9), 2) AS "42_usc_num",
           split_part(line, chr(9), 3) AS excl_description,
           regexp_replace(split_part(line, chr(9), 1), '[^0-9a-zA-Z]', '', 'g') AS excltype
    FROM authority_lines
),
files AS (
    SELECT snapshot_file, CASE WHEN length(snapshot_file) >= 12 THEN CASE WHEN regexp_full_match(substr(snapshot_file, length(snapshot_file) - 11, 8), '[0-9]{8}') AND substr(snapshot_file, length(snapshot_file) - 11, 8) >= '00010101' THEN CAST(try_strptime(substr(snapshot_file, length(snapshot_file) - 11, 8), '%Y%m%d') AS DATE) END END AS d
    FROM (SELECT DISTINCT snapshot_file FROM exclusion_rows)
    WHERE starts_with(snapshot_file, 'excl')
),
newest AS (SELECT snapshot_file, d FROM files ORDER BY d DESC, snapshot_file DESC LIMIT 1)
SELECT coalesce(r.LASTNAME, '') AS lastname,
       coalesce(r.FIRSTNAME, '') AS firstname,
       coalesce(r.MIDNAME, '') AS midname,
       coalesce(r.BUSNAME, '') AS busname,
       coalesce(r.GENERAL, '') AS general,
       coalesce(r.SPECIALTY, '') AS specialty,
       coalesce(r.UPIN, '') AS upin,
       coalesce(r.NPI, '') AS npi,
       CASE WHEN regexp_full_match(coalesce(r.DOB, ''), '[0-9]{8}') AND coalesce(r.DOB, '') >= '00010101' THEN CAST(try_strptime(coalesce(r.DOB, ''), '%Y%m%d') AS DATE) END AS dob,
       coalesce(r.ADDRESS, '') AS address,
       coalesce(r.CITY, '') AS city,
       coalesce(r.STATE, '') AS state,
       coalesce(r.ZIP, '') AS zip,
       coalesce(r.EXCLTYPE, '') AS excltype,
       CASE WHEN regexp_full_match(coalesce(r.EXCLDATE, ''), '[0-9]{8}') AND coalesce(r.EXCLDATE, '') >= '00010101' THEN CAST(try_strptime(coalesce(r.EXCLDATE, ''), '%Y%m%d') AS DATE) END AS excldate,
       CASE WHEN regexp_full_match(coalesce(r.REINDATE, ''), '[0-9]{8}') AND coalesce(r.REINDATE, '') >= '00010101' THEN CAST(try_strptime(coalesce(r.REINDATE, ''), '%Y%m%d') AS DATE) END AS reindate,
       CASE WHEN regexp_full_match(coalesce(r.WAIVERDATE, ''), '[0-9]{8}') AND coalesce(r.WAIVERDATE, '') >= '00010101' THEN CAST(try_strptime(coalesce(r.WAIVERDATE, ''), '%Y%m%d') AS DATE) END AS waiverdate,
       coalesce(r.WVRSTATE, '') AS wvrstate,
       a.ssa_num,
       a."42_usc_num",
       a.excl_description,
       CAST(n.d AS TIMESTAMP) AS _input_file_date
FROM exclusion_rows r
JOIN newest n ON r.snapshot_file = n.snapshot_file
LEFT JOIN authorities a ON coalesce(r.EXCLTYPE, '') = a.excltype
