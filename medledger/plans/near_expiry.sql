-- Stock rows of 2019-10-20 expiring before 2020-04-20 with that day's net sales of their lot.
WITH st AS (SELECT * FROM stock WHERE day = DATE '2019-10-20' AND expiry < DATE '2020-04-20'),
sl AS (
    SELECT goodsid, batch, lots, expiry, sum(CASE WHEN saletype = '销售出库' THEN qty ELSE -qty END) AS sq
    FROM ledger WHERE day = DATE '2019-10-20' AND saletype IN ('销售出库', '销退验入')
    GROUP BY 1, 2, 3, 4
)
SELECT s.goodsid, g.goodsname, g.goodsspetype, g.goodsunit, g.vendorname, g.approvedno,
       CAST(coalesce(sl.sq, 0) AS DOUBLE) AS saleqty, CAST(s.qty AS DOUBLE) AS surqty, s.lots, s.batch, g.goodstype,
       DATE '2019-10-20' AS cfr_date, s.expiry AS latest_date
FROM st s
LEFT JOIN sl ON sl.goodsid = s.goodsid AND sl.batch = s.batch AND sl.lots = s.lots
LEFT JOIN goods g ON g.goodsid = s.goodsid
