-- Every stored row with the attributes of the authority whose key equals EXCLTYPE exactly.
WITH authorities AS (
    SELECT split_part(line, chr(9), 1) AS ssa_num,
           split_part(line, chr(9), 2) AS "42_usc_num",
           split_part(line, chr(9), 3) AS excl_description,
           regexp_replace(split_part(line, chr(9), 1), '[^0-9a-zA-Z]', '', 'g') AS excltype
    FROM authority_lines
)
SELECT r.snapshot_file,
       r.LASTNAME AS lastname,
       r.FIRSTNAME AS firstname,
       r.MIDNAME AS midname,
       r.BUSNAME AS busname,
       r.GENERAL AS general,
       r.SPECIALTY AS specialty,
       r.UPIN AS upin,
       r.NPI AS npi,
       r.DOB AS dob,
       r.ADDRESS AS address,
       r.CITY AS city,
       r.STATE AS state,
       r.ZIP AS zip,
       r.EXCLTYPE AS excltype,
       r.EXCLDATE AS excldate,
       r.REINDATE AS reindate,
       r.WAIVERDATE AS waiverdate,
       r.WVRSTATE AS wvrstate,
       a.ssa_num,
       a."42_usc_num",
       a.excl_description
FROM exclusion_rows r
LEFT JOIN authorities a ON r.EXCLTYPE = a.excltype
