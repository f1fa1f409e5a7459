-- Per lot key and customer: sales and sales returns, each movement once, summed; customer name and channel.
WITH once AS (
    SELECT DISTINCT goodsid, lots, batch, customerid, saledtlid, saletype, qty, day
    FROM ledger
    WHERE saletype IN ('销售出库', '销退验入')
),
per AS (
    SELECT goodsid, lots, batch, customerid,
           CAST(coalesce(sum(CASE WHEN saletype = '销售出库' THEN qty END), 0) AS DECIMAL(38, 4)) AS shipped_qty,
           CAST(coalesce(sum(CASE WHEN saletype = '销退验入' THEN qty END), 0) AS DECIMAL(38, 4)) AS returned_qty,
           min(day) AS first_day, max(day) AS last_day
    FROM once
    GROUP BY 1, 2, 3, 4
)
SELECT p.goodsid, p.lots, p.batch, p.customerid, c.name AS customername,
       CASE WHEN c.id IS NULL THEN NULL
            WHEN c.business_type IN ('零售', '商业零售', '农村药店', '农村诊所') THEN '终端板块'
            WHEN c.business_type = '零售及连锁' THEN '连锁板块'
            WHEN c.business_type IN ('医疗机构', '医院', '卫生院', '乡卫生院') THEN '医疗板块'
            ELSE '商业调拨' END AS channel_name,
       p.shipped_qty, p.returned_qty, CAST(p.shipped_qty - p.returned_qty AS DECIMAL(38, 4)) AS net_qty,
       p.first_day, p.last_day
FROM per p
LEFT JOIN parties c ON c.side = 'customer' AND c.id = p.customerid
