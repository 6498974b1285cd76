-- The authority lookup with its derived key.
WITH authorities AS (
    SELECT split_part(line, chr(9), 1) AS ssa_num,
           split_part(line, chr(9), 2) AS "42_usc_num",
           split_part(line, chr(9), 3) AS excl_description,
           regexp_replace(split_part(line, chr(9), 1), '[^0-9a-zA-Z]', '', 'g') AS excltype
    FROM authority_lines
)
SELECT ssa_num, "42_usc_num", excl_description, excltype FROM authorities
