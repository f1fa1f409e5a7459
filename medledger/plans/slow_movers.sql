-- Products whose net sales from 2019-08-17 to before 2019-10-20 are below 20% of net purchases.
WITH mv AS (
    SELECT l.goodsid, l.saletype, l.qty
    FROM ledger l JOIN stock s
      ON s.goodsid = l.goodsid AND s.lots = l.lots AND s.batch = l.batch AND s.day = l.day AND s.warehouseid = l.warehouseid
    WHERE l.day >= DATE '2019-08-17' AND l.day < DATE '2019-10-20'
      AND l.saletype IN ('销售出库', '销退验入', '采购入库', '采退出库')
),
sales AS (
    SELECT goodsid, sum(CASE WHEN saletype = '销售出库' THEN qty ELSE -qty END) AS saleqty
    FROM mv WHERE saletype IN ('销售出库', '销退验入') GROUP BY 1
),
purch AS (
    SELECT goodsid, sum(CASE WHEN saletype = '采购入库' THEN qty ELSE -qty END) AS suqty
    FROM mv WHERE saletype IN ('采购入库', '采退出库') GROUP BY 1
),
sg AS (SELECT s.goodsid, s.saleqty, g.goodsname, g.goodsspetype, g.vendorname, g.approvedno, g.goodsunit, g.goodstype
       FROM sales s JOIN goods g ON g.goodsid = s.goodsid),
pg AS (SELECT p.goodsid, p.suqty, g.goodsname, g.goodsspetype, g.vendorname, g.approvedno
       FROM purch p JOIN goods g ON g.goodsid = p.goodsid)
SELECT sg.goodsid, sg.goodsname, sg.goodsspetype, sg.goodsunit, sg.vendorname, sg.approvedno,
       CAST(sg.saleqty AS DOUBLE) AS saleqty, 0.2 * CAST(pg.suqty AS DOUBLE) AS offline, sg.goodstype,
       DATE '2019-10-20' AS cfr_date
FROM sg JOIN pg ON sg.goodsname = pg.goodsname AND sg.goodsspetype = pg.goodsspetype
               AND sg.vendorname = pg.vendorname AND sg.approvedno = pg.approvedno
WHERE CAST(sg.saleqty AS DOUBLE) < 0.2 * CAST(pg.suqty AS DOUBLE)
