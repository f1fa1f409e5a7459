-- Sales channel of each party's business type, matched as exact text.
SELECT id, side, name, business_type,
       CASE WHEN business_type IN ('零售', '商业零售', '农村药店', '农村诊所') THEN '终端板块'
            WHEN business_type = '零售及连锁' THEN '连锁板块'
            WHEN business_type IN ('医疗机构', '医院', '卫生院', '乡卫生院') THEN '医疗板块'
            ELSE '商业调拨' END AS channel_name
FROM parties
