-- First-pass city of every distinct address.
SELECT a AS address, CASE WHEN a IS NULL THEN NULL
                WHEN regexp_full_match(a, '(北京市|重庆市|天津市|上海市)[^\n\r\x{85}\x{2028}\x{2029}]+') THEN
                    CASE WHEN instr(a, '区') > 3 THEN substring(a, 4, instr(a, '区') - 3) ELSE substring(a, 1, 3) END
                WHEN instr(a, '市') > 1 THEN
                    CASE WHEN instr(substring(a, 1, instr(a, '市')), '省') > 1
                         THEN substring(substring(a, 1, instr(a, '市')), instr(a, '省') + 1)
                         ELSE substring(a, 1, instr(a, '市')) END
           END AS city
FROM (SELECT DISTINCT address AS a FROM source_customers)
