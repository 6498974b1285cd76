-- Every stored row with the four date columns parsed; other values and nulls unchanged.
SELECT snapshot_file,
       r.LASTNAME AS lastname,
       r.FIRSTNAME AS firstname,
       r.MIDNAME AS midname,
       r.BUSNAME AS busname,
       r.GENERAL AS general,
       r.SPECIALTY AS specialty,
       r.UPIN AS upin,
       r.NPI AS npi,
       CASE WHEN regexp_full_match(r.DOB, '[0-9]{8}') AND r.DOB >= '00010101' THEN CAST(try_strptime(r.DOB, '%Y%m%d') AS DATE) END AS dob,
       r.ADDRESS AS address,
       r.CITY AS city,
       r.STATE AS state,
       r.ZIP AS zip,
       r.EXCLTYPE AS excltype,
       CASE WHEN regexp_full_match(r.EXCLDATE, '[0-9]{8}') AND r.EXCLDATE >= '00010101' THEN CAST(try_strptime(r.EXCLDATE, '%Y%m%d') AS DATE) END AS excldate,
       CASE WHEN regexp_full_match(r.REINDATE, '[0-9]{8}') AND r.REINDATE >= '00010101' THEN CAST(try_strptime(r.REINDATE, '%Y%m%d') AS DATE) END AS reindate,
       CASE WHEN regexp_full_match(r.WAIVERDATE, '[0-9]{8}') AND r.WAIVERDATE >= '00010101' THEN CAST(try_strptime(r.WAIVERDATE, '%Y%m%d') AS DATE) END AS waiverdate,
       r.WVRSTATE AS wvrstate
FROM exclusion_rows r
