-- Per stored snapshot: rows, distinct rows and rows without a provider number.
WITH t AS (SELECT snapshot_file, coalesce(LASTNAME, '') AS LASTNAME, coalesce(FIRSTNAME, '') AS FIRSTNAME, coalesce(MIDNAME, '') AS MIDNAME, coalesce(BUSNAME, '') AS BUSNAME, coalesce(GENERAL, '') AS GENERAL, coalesce(SPECIALTY, '') AS SPECIALTY, coalesce(UPIN, '') AS UPIN, coalesce(NPI, '') AS NPI, coalesce(DOB, '') AS DOB, coalesce(ADDRESS, '') AS ADDRESS, coalesce(CITY, '') AS CITY, coalesce(STATE, '') AS STATE, coalesce(ZIP, '') AS ZIP, coalesce(EXCLTYPE, '') AS EXCLTYPE, coalesce(EXCLDATE, '') AS EXCLDATE, coalesce(REINDATE, '') AS REINDATE, coalesce(WAIVERDATE, '') AS WAIVERDATE, coalesce(WVRSTATE, '') AS WVRSTATE, count(*) AS c FROM exclusion_rows GROUP BY ALL)
SELECT snapshot_file, CASE WHEN length(snapshot_file) >= 12 THEN CASE WHEN regexp_full_match(substr(snapshot_file, length(snapshot_file) - 11, 8), '[0-9]{8}') AND substr(snapshot_file, length(snapshot_file) - 11, 8) >= '00010101' THEN CAST(try_strptime(substr(snapshot_file, length(snapshot_file) - 11, 8), '%Y%m%d') AS DATE) END END AS snapshot_date,
       CAST(sum(c) AS BIGINT) AS rows, count(*) AS distinct_rows,
       CAST(sum(CASE WHEN NPI IN ('0000000000', '') THEN c ELSE 0 END) AS BIGINT) AS no_npi_rows
FROM t GROUP BY snapshot_file
