-- The fact flattened with goods and party dimensions.
WITH fact AS (
    WITH fact AS (
        SELECT *,
               saletype IN ('销退验入', '采退出库') AS neg,
               CASE WHEN saletype IN ('销售出库', '销退验入') THEN 'customer' ELSE 'supplier' END AS side
        FROM ledger
        WHERE saletype IN ('销售出库', '销退验入', '采购入库', '采退出库')
    ),
    months AS (
        SELECT unnest(generate_series(date_trunc('month', min(day)), date_trunc('month', max(day)), INTERVAL 1 MONTH)) AS m
        FROM stock
    ),
    calendar AS (
        SELECT DISTINCT d FROM (
            SELECT last_day(CAST(m AS DATE)) AS d FROM months
            UNION ALL
            SELECT max(day) FROM stock
        )
    ),
    closing AS (
        SELECT s.goodsid, strftime(s.day, '%Y-%m') AS ym, sum(CAST(trunc(s.qty) AS BIGINT)) AS q
        FROM stock s JOIN calendar c ON s.day = c.d
        GROUP BY 1, 2
    ),
    receipts AS (
        SELECT r.goodsid, r.lots, r.batch, coalesce(p.name, '其他') AS suppliername
        FROM ledger r LEFT JOIN parties p ON p.side = 'supplier' AND p.id = r.customerid
        WHERE r.saletype = '采购入库'
    )
    SELECT f.saledtlid, f.saleid, f.saletype, f.customerid, f.goodsid, f.warehouseid,
           CAST(f.price AS DOUBLE) AS price,
           CAST(CASE WHEN f.neg THEN -trunc(f.qty) ELSE trunc(f.qty) END AS INTEGER) AS goodsqty,
           CAST(CASE WHEN f.neg THEN -trunc(f.amount) ELSE trunc(f.amount) END AS INTEGER) AS money,
           f.lots, f.batch, f.expiry AS latestdate, f.salerid, f.day AS cfr_date,
           strftime(f.day, '%Y%m') AS cfr_month,
           CAST(CASE WHEN f.neg THEN -trunc(f.balance_qty) ELSE trunc(f.balance_qty) END AS INTEGER) AS surplusqty,
           CAST(coalesce(cur.q, 0) AS BIGINT) AS nowqty,
           CAST(coalesce(prev.q, 0) AS BIGINT) AS lastqty,
           CASE WHEN p.id IS NULL THEN NULL
                WHEN p.business_type IN ('零售', '商业零售', '农村药店', '农村诊所') THEN '终端板块'
                WHEN p.business_type = '零售及连锁' THEN '连锁板块'
                WHEN p.business_type IN ('医疗机构', '医院', '卫生院', '乡卫生院') THEN '医疗板块'
                ELSE '商业调拨' END AS channel_name,
           coalesce(r.suppliername, '其他') AS suppliername
    FROM fact f
    LEFT JOIN closing cur ON cur.goodsid = f.goodsid AND cur.ym = strftime(f.day, '%Y-%m')
    LEFT JOIN closing prev ON prev.goodsid = f.goodsid
        AND prev.ym = strftime(CAST(date_trunc('month', f.day) - INTERVAL 1 MONTH AS DATE), '%Y-%m')
    LEFT JOIN parties p ON p.id = f.customerid AND p.side = f.side
    LEFT JOIN receipts r ON r.goodsid = f.goodsid AND r.lots = f.lots AND r.batch = f.batch
),
m AS (
    SELECT g.goodsid, r.rate, r.pack_unit
    FROM goods g JOIN unit_rates r ON r.goodsid = g.goodsid AND r.base_unit = g.goodsunit
    WHERE r.rate IS NOT NULL
),
best AS (SELECT goodsid, max(rate) AS changel FROM m GROUP BY 1),
unit AS (
    SELECT b.goodsid, b.changel, max(m.pack_unit) AS bigunit
    FROM best b JOIN m ON m.goodsid = b.goodsid AND m.rate = b.changel GROUP BY 1, 2
),
gd AS (SELECT g.*, u.bigunit FROM goods g LEFT JOIN unit u ON u.goodsid = g.goodsid),
pd AS (SELECT DISTINCT id AS customerid, name AS customername, business_type AS customertype FROM parties)
SELECT pd.customername, f.saledtlid, trim(gd.goodsname) AS goodsname, gd.goodsspetype, f.lots, f.batch,
       f.goodsqty AS saleqty, gd.goodsunit, CAST(f.money AS DECIMAL(18, 2)) AS salemoney, '元' AS moneyunity,
       f.cfr_date, pd.customertype, gd.goodstype, f.channel_name, gd.bigunit, gd.vendorname, f.suppliername,
       gd.approvedno, strftime(f.cfr_date, '%Y-%m') AS ym
FROM fact f
LEFT JOIN gd ON gd.goodsid = f.goodsid
LEFT JOIN pd ON pd.customerid = f.customerid
