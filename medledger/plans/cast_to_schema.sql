-- Lot-days since 2019-07-01 below a supplier's monthly purchase average, repeated per unit rate.
WITH a AS (
    SELECT goodsid, lots, batch, day, sum(qty) AS qty FROM stock WHERE day >= DATE '2019-07-01' GROUP BY 1, 2, 3, 4
),
b AS (
    SELECT l.goodsid, l.lots, l.batch, p.name AS suppliername, g.goodsname, g.goodsspetype, g.approvedno,
           CAST(sum(CASE WHEN l.saletype = '采购入库' THEN l.qty ELSE -l.qty END) AS DOUBLE) / 3 AS avgqty
    FROM ledger l
    LEFT JOIN parties p ON p.side = 'supplier' AND p.id = l.customerid
    LEFT JOIN goods g ON g.goodsid = l.goodsid
    WHERE l.saletype IN ('采购入库', '采退出库') AND l.day >= DATE '2019-07-01' AND l.day < DATE '2019-09-30'
    GROUP BY l.goodsid, l.lots, l.batch, l.customerid, l.saletype, p.name, g.goodsname, g.goodsspetype, g.approvedno
),
grp AS (
    SELECT a.goodsid, b.suppliername, a.day, a.batch, a.lots, b.goodsname, b.goodsspetype, b.approvedno,
           CAST(sum(a.qty) AS DOUBLE) AS qty, sum(b.avgqty) AS avgqty
    FROM a JOIN b ON b.goodsid = a.goodsid AND b.lots = a.lots AND b.batch = a.batch
    WHERE CAST(a.qty AS DOUBLE) < b.avgqty
    GROUP BY 1, 2, 3, 4, 5, 6, 7, 8
)
SELECT g.qty, g.avgqty, TRY_CAST(g.goodsid AS INTEGER) AS goodsid, g.goodsname, g.goodsspetype, g.approvedno,
       g.suppliername, g.batch, g.lots, r.rate AS changel, g.day AS cfr_date
FROM grp g LEFT JOIN unit_rates r ON r.goodsid = g.goodsid
