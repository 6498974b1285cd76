-- Quarantined rows of the newest snapshot with their reasons.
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
newest AS (SELECT snapshot_file, d FROM files ORDER BY d DESC, snapshot_file DESC LIMIT 1),
b AS (
    SELECT coalesce(LASTNAME, '') AS LASTNAME, coalesce(FIRSTNAME, '') AS FIRSTNAME, coalesce(MIDNAME, '') AS MIDNAME, coalesce(BUSNAME, '') AS BUSNAME, coalesce(GENERAL, '') AS GENERAL, coalesce(SPECIALTY, '') AS SPECIALTY, coalesce(UPIN, '') AS UPIN, coalesce(NPI, '') AS NPI, coalesce(DOB, '') AS DOB, coalesce(ADDRESS, '') AS ADDRESS, coalesce(CITY, '') AS CITY, coalesce(STATE, '') AS STATE, coalesce(ZIP, '') AS ZIP, coalesce(EXCLTYPE, '') AS EXCLTYPE, coalesce(EXCLDATE, '') AS EXCLDATE, coalesce(REINDATE, '') AS REINDATE, coalesce(WAIVERDATE, '') AS WAIVERDATE, coalesce(WVRSTATE, '') AS WVRSTATE
    FROM exclusion_rows r JOIN newest n ON r.snapshot_file = n.snapshot_file
),
marked AS (
    SELECT *, row_number() OVER (PARTITION BY LASTNAME, FIRSTNAME, MIDNAME, BUSNAME, GENERAL, SPECIALTY, UPIN, NPI, DOB, ADDRESS, CITY, STATE, ZIP, EXCLTYPE, EXCLDATE, REINDATE, WAIVERDATE, WVRSTATE) AS copy_no FROM b
),
reasoned AS (
    SELECT LASTNAME, FIRSTNAME, MIDNAME, BUSNAME, GENERAL, SPECIALTY, UPIN, NPI, DOB, ADDRESS, CITY, STATE, ZIP, EXCLTYPE, EXCLDATE, REINDATE, WAIVERDATE, WVRSTATE,
           list_filter([
               CASE WHEN EXCLTYPE NOT IN (SELECT excltype FROM authorities) THEN 'unknown_excltype' END,
               CASE WHEN (CASE WHEN regexp_full_match(EXCLDATE, '[0-9]{8}') AND EXCLDATE >= '00010101' THEN CAST(try_strptime(EXCLDATE, '%Y%m%d') AS DATE) END) IS NULL THEN 'bad_excldate' END,
               CASE WHEN NOT (((CASE WHEN regexp_full_match(coalesce(DOB, ''), '[0-9]{8}') AND coalesce(DOB, '') >= '00010101' THEN CAST(try_strptime(coalesce(DOB, ''), '%Y%m%d') AS DATE) END) IS NOT NULL OR coalesce(DOB, '') IN ('', '00000000')) AND ((CASE WHEN regexp_full_match(coalesce(REINDATE, ''), '[0-9]{8}') AND coalesce(REINDATE, '') >= '00010101' THEN CAST(try_strptime(coalesce(REINDATE, ''), '%Y%m%d') AS DATE) END) IS NOT NULL OR coalesce(REINDATE, '') IN ('', '00000000')) AND ((CASE WHEN regexp_full_match(coalesce(WAIVERDATE, ''), '[0-9]{8}') AND coalesce(WAIVERDATE, '') >= '00010101' THEN CAST(try_strptime(coalesce(WAIVERDATE, ''), '%Y%m%d') AS DATE) END) IS NOT NULL OR coalesce(WAIVERDATE, '') IN ('', '00000000'))) THEN 'bad_date' END,
               CASE WHEN copy_no > 1 THEN 'duplicate' END
           ], lambda x: x IS NOT NULL) AS reasons
    FROM marked
)
SELECT * FROM reasoned WHERE len(reasons) > 0
