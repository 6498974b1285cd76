-- One landed snapshot read back as text: stored values with null as ''.
SELECT coalesce(LASTNAME, '') AS LASTNAME,
       coalesce(FIRSTNAME, '') AS FIRSTNAME,
       coalesce(MIDNAME, '') AS MIDNAME,
       coalesce(BUSNAME, '') AS BUSNAME,
       coalesce(GENERAL, '') AS GENERAL,
       coalesce(SPECIALTY, '') AS SPECIALTY,
       coalesce(UPIN, '') AS UPIN,
       coalesce(NPI, '') AS NPI,
       coalesce(DOB, '') AS DOB,
       coalesce(ADDRESS, '') AS ADDRESS,
       coalesce(CITY, '') AS CITY,
       coalesce(STATE, '') AS STATE,
       coalesce(ZIP, '') AS ZIP,
       coalesce(EXCLTYPE, '') AS EXCLTYPE,
       coalesce(EXCLDATE, '') AS EXCLDATE,
       coalesce(REINDATE, '') AS REINDATE,
       coalesce(WAIVERDATE, '') AS WAIVERDATE,
       coalesce(WVRSTATE, '') AS WVRSTATE
FROM exclusion_rows
WHERE snapshot_file = 'excl_r_20241215.csv'
