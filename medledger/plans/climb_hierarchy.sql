-- Locality of each distinct address matched to area nodes by name, climbed four steps.
WITH nxt AS (SELECT id, CASE WHEN pid < 35 THEN id ELSE pid END AS t FROM area),
loc AS (
    SELECT a AS address, CASE WHEN instr(loc0, '省') > 1 THEN substring(loc0, instr(loc0, '省') + 1) ELSE loc0 END AS locality
    FROM (SELECT a, CASE WHEN instr(a, '市') > 1 THEN substring(a, 1, instr(a, '市'))
                WHEN instr(a, '区') > 1 THEN substring(a, 1, instr(a, '区'))
                WHEN instr(a, '县') > 1 THEN substring(a, 1, instr(a, '县')) END AS loc0 FROM (SELECT DISTINCT address AS a FROM source_customers))
)
SELECT l.address, l.locality, n.id AS area_id, reached.name AS city
FROM loc l
LEFT JOIN area n ON n.name = l.locality
LEFT JOIN nxt s1 ON s1.id = n.id
LEFT JOIN nxt s2 ON s2.id = s1.t
LEFT JOIN nxt s3 ON s3.id = s2.t
LEFT JOIN nxt s4 ON s4.id = s3.t
LEFT JOIN area reached ON reached.id = s4.t
