-- Signed purchases from 2019-07-01 to before 2019-09-30 divided by 3, per lot, supplier and movement type.
SELECT l.goodsid, l.lots, l.batch, l.customerid, l.saletype, p.name AS suppliername,
       g.goodsname, g.goodsspetype, g.approvedno,
       CAST(sum(CASE WHEN l.saletype = '采购入库' THEN l.qty ELSE -l.qty END) AS DOUBLE) / 3 AS avgqty
FROM ledger l
LEFT JOIN parties p ON p.side = 'supplier' AND p.id = l.customerid
LEFT JOIN goods g ON g.goodsid = l.goodsid
WHERE l.saletype IN ('采购入库', '采退出库') AND l.day >= DATE '2019-07-01' AND l.day < DATE '2019-09-30'
GROUP BY 1, 2, 3, 4, 5, 6, 7, 8, 9
