-- Latest stock per product over average daily net sales from 2019-07-01 to before 2019-10-20 (111 days).
WITH on_hand AS (
    SELECT goodsid, sum(qty) AS stock_qty
    FROM (SELECT DISTINCT goodsid, warehouseid, lots, batch, qty FROM stock
          WHERE day = (SELECT max(day) FROM stock WHERE day <= DATE '2019-10-20'))
    GROUP BY 1
),
sold AS (
    SELECT goodsid, sum(CASE WHEN saletype = '销售出库' THEN qty ELSE -qty END) AS net
    FROM (SELECT DISTINCT saledtlid, goodsid, saletype, qty, day FROM ledger)
    WHERE day >= DATE '2019-07-01' AND day < DATE '2019-10-20' AND saletype IN ('销售出库', '销退验入')
    GROUP BY 1
),
both_ AS (
    SELECT coalesce(h.goodsid, s.goodsid) AS goodsid, CAST(coalesce(h.stock_qty, 0) AS DECIMAL(38, 4)) AS stock_qty,
           CAST(coalesce(s.net, 0) AS DOUBLE) / 111 AS daily_sales
    FROM on_hand h FULL JOIN sold s ON s.goodsid = h.goodsid
)
SELECT b.goodsid, g.goodsname, b.stock_qty, b.daily_sales,
       CASE WHEN b.daily_sales > 0 THEN CAST(b.stock_qty AS DOUBLE) / b.daily_sales END AS cover_days,
       DATE '2019-10-20' AS as_of
FROM both_ b LEFT JOIN goods g ON g.goodsid = b.goodsid
