-- Shared class of each source row's trimmed type code, by system.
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
    ) AS r(system, code, class))
SELECT sc.system || sc.source_id AS id, sc.type_code,
       CASE WHEN sc.type_code IS NULL OR sc.source_id IS NULL THEN '' ELSE coalesce(r.class, '其他') END AS class
FROM source_customers sc
LEFT JOIN rules r ON r.system = sc.system
    AND r.code = regexp_replace(regexp_replace(sc.type_code, '^[\x00-\x20]+', ''), '[\x00-\x20]+$', '')
