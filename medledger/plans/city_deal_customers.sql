-- Unresolved located customers with the first-pass city of their address.
WITH located AS (
    WITH rules AS (SELECT * FROM (VALUES
            ('1000', '1', '商业'), ('1000', '10', '商业'), ('1000', '2', '医疗机构'), ('1000', '8', '医疗机构'), ('1000', '9', '医疗机构'),
            ('1000', '4', '二终端'), ('1000', '3', '三终端'), ('1000', '5', '三终端'), ('1000', '6', '三终端'), ('1000', '7', '三终端'),
            ('1000', '11', '三终端'), ('1000', '16', '三终端'), ('1000', '17', '三终端'), ('1000', '12', '工业'),
            ('2000', '23', '商业'), ('2000', '28', '医疗机构'), ('2000', '24', '二终端'), ('2000', '22', '三终端'),
            ('2000', '25', '三终端'), ('2000', '26', '三终端'), ('2000', '27', '三终端'),
            ('3000', '经营企业', '商业'), ('3000', '医疗机构', '医疗机构'), ('3000', '生产企业', '工业'),
            ('4000', '2', '商业'), ('4000', '0', '医疗机构'), ('4000', '1', '医疗机构'), ('4000', '4', '医疗机构'), ('4000', '7', '医疗机构'),
            ('4000', '8', '医疗机构'), ('4000', '3', '三终端'), ('4000', '5', '三终端'), ('4000', '6', '三终端'), ('4000', '9', '三终端'),
            ('4000', '10', '三终端'), ('4000', '11', '三终端'),
            ('n5000', '批发企业', '商业'), ('n5000', '医疗机构', '医疗机构'), ('n5000', '乡卫生院', '三终端'),
            ('n5000', '农村诊所', '三终端'), ('n5000', '零售及连锁', '三终端'), ('n5000', '生产企业', '工业'),
            ('6000', '7', '商业'), ('6000', '3', '医疗机构'), ('6000', '4', '医疗机构'), ('6000', '1', '二终端'), ('6000', '2', '三终端'),
            ('6000', '5', '三终端'), ('6000', '6', '三终端'), ('6000', '8', '三终端'), ('6000', '9', '三终端'),
            ('7000', '0', '商业'), ('7000', '1', '医疗机构'), ('7000', '2', '医疗机构'), ('7000', '3', '三终端'), ('7000', '4', '三终端'),
            ('7000', '5', '工业')
        ) AS r(system, code, class)),
    conf AS (
        SELECT sc.system, sc.source_id, sc.system || sc.source_id AS id, sc.name AS customname, sc.type_code AS customtype, sc.address,
               CASE sc.system WHEN '1000' THEN ap.name WHEN '3000' THEN sc.province ELSE '' END AS province,
               CASE sc.system WHEN '1000' THEN ac.name WHEN '3000' THEN sc.city ELSE '' END AS city,
               sc.contact AS contactname,
               CASE WHEN sc.system = 'n5000' THEN coalesce(sc.mobile, sc.landline) ELSE sc.mobile END AS phone
        FROM source_customers sc
        LEFT JOIN area ap ON ap.id = sc.province_id
        LEFT JOIN area ac ON ac.id = sc.city_id
        WHERE sc.system IN ('1000', '2000', '3000', '4000', 'n5000', '6000', '7000')
    ),
    new AS (SELECT * FROM conf c WHERE NOT EXISTS (SELECT 1 FROM customer_links k WHERE k.customerid = c.id)),
    classed AS (
        SELECT n.*,
               CASE WHEN n.customtype IS NULL OR n.source_id IS NULL THEN '' ELSE coalesce(r.class, '其他') END AS cls
        FROM new n LEFT JOIN rules r ON r.system = n.system
            AND r.code = regexp_replace(regexp_replace(n.customtype, '^[\x00-\x20]+', ''), '[\x00-\x20]+$', '')
    ),
    p1 AS (
        SELECT DISTINCT id, customname, cls AS customtype, address,
               CASE WHEN nullif(province, '') IS NOT NULL AND nullif(city, '') IS NOT NULL THEN province ELSE '' END AS province,
               CASE WHEN nullif(province, '') IS NOT NULL AND nullif(city, '') IS NOT NULL THEN city
                    ELSE (SELECT CASE WHEN a IS NULL THEN NULL
                    WHEN regexp_full_match(a, '(北京市|重庆市|天津市|上海市)[^\n\r\x{85}\x{2028}\x{2029}]+') THEN
                        CASE WHEN instr(a, '区') > 3 THEN substring(a, 4, instr(a, '区') - 3) ELSE substring(a, 1, 3) END
                    WHEN instr(a, '市') > 1 THEN
                        CASE WHEN instr(substring(a, 1, instr(a, '市')), '省') > 1
                             THEN substring(substring(a, 1, instr(a, '市')), instr(a, '省') + 1)
                             ELSE substring(a, 1, instr(a, '市')) END
               END FROM (SELECT address AS a)) END AS city,
               contactname, phone
        FROM classed
    ),
    m1 AS (SELECT p1.*, pc.province AS pcp, pc.city AS pcc FROM p1 LEFT JOIN province_city pc ON pc.city = p1.city),
    miss AS (
        SELECT id, customname, customtype, address, contactname, phone,
               (SELECT CASE WHEN instr(loc0, '省') > 1 THEN substring(loc0, instr(loc0, '省') + 1) ELSE loc0 END FROM (SELECT CASE WHEN instr(a, '市') > 1 THEN substring(a, 1, instr(a, '市'))
                    WHEN instr(a, '区') > 1 THEN substring(a, 1, instr(a, '区'))
                    WHEN instr(a, '县') > 1 THEN substring(a, 1, instr(a, '县')) END AS loc0 FROM (SELECT address AS a))) AS loc
        FROM m1 WHERE pcc IS NULL
    ),
    nxt AS (SELECT id, CASE WHEN pid < 35 THEN id ELSE pid END AS t FROM area),
    climb AS (
        SELECT n.name, reached.name AS city
        FROM area n
        LEFT JOIN nxt s1 ON s1.id = n.id
        LEFT JOIN nxt s2 ON s2.id = s1.t
        LEFT JOIN nxt s3 ON s3.id = s2.t
        LEFT JOIN nxt s4 ON s4.id = s3.t
        LEFT JOIN area reached ON reached.id = s4.t
    ),
    m2 AS (SELECT miss.*, cl.city AS ccity FROM miss LEFT JOIN climb cl ON cl.name = miss.loc)
    SELECT id, customname, customtype, address, pcp AS province, city, contactname, phone, true AS resolved
    FROM m1 WHERE pcc IS NOT NULL
    UNION ALL
    SELECT m2.id, m2.customname, m2.customtype, m2.address, pc.province, m2.ccity AS city, m2.contactname, m2.phone,
           pc.province IS NOT NULL AS resolved
    FROM m2 LEFT JOIN province_city pc ON pc.city = m2.ccity
)
SELECT id, customname, customtype, address,
       (SELECT CASE WHEN a IS NULL THEN NULL
                WHEN regexp_full_match(a, '(北京市|重庆市|天津市|上海市)[^\n\r\x{85}\x{2028}\x{2029}]+') THEN
                    CASE WHEN instr(a, '区') > 3 THEN substring(a, 4, instr(a, '区') - 3) ELSE substring(a, 1, 3) END
                WHEN instr(a, '市') > 1 THEN
                    CASE WHEN instr(substring(a, 1, instr(a, '市')), '省') > 1
                         THEN substring(substring(a, 1, instr(a, '市')), instr(a, '省') + 1)
                         ELSE substring(a, 1, instr(a, '市')) END
           END FROM (SELECT address AS a)) AS city,
       contactname, phone
FROM located WHERE NOT resolved
