-- Fallback locality of every distinct address.
SELECT a AS address, CASE WHEN instr(loc0, '省') > 1 THEN substring(loc0, instr(loc0, '省') + 1) ELSE loc0 END AS locality
FROM (SELECT a, CASE WHEN instr(a, '市') > 1 THEN substring(a, 1, instr(a, '市'))
                WHEN instr(a, '区') > 1 THEN substring(a, 1, instr(a, '区'))
                WHEN instr(a, '县') > 1 THEN substring(a, 1, instr(a, '县')) END AS loc0 FROM (SELECT DISTINCT address AS a FROM source_customers))
