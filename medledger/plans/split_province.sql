-- Pieces between province markers (trailing empty pieces removed) and the text before the first marker.
SELECT address,
       CASE WHEN address IS NULL OR NOT contains(address, '省') THEN NULL
            WHEN rtrim(address, '省') = '' THEN CAST([] AS VARCHAR[])
            ELSE string_split(rtrim(address, '省'), '省') END AS parts,
       CASE WHEN instr(address, '省') > 1 THEN substring(address, 1, instr(address, '省') - 1) END AS before_province
FROM (SELECT DISTINCT address FROM source_customers)
