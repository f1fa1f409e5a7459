-- Change of each stored lot between two reports against the movements in between.
WITH reports AS (
    SELECT DISTINCT goodsid, warehouseid, lots, batch, day, qty FROM stock
),
pairs AS (
    SELECT *, lag(day) OVER p AS prev_day, lag(qty) OVER p AS opening FROM reports
    WINDOW p AS (PARTITION BY goodsid, warehouseid, lots, batch ORDER BY day)
),
moved AS (
    SELECT DISTINCT saledtlid, goodsid, warehouseid, lots, batch, day, CASE WHEN saletype IN ('采购入库', '销退验入') THEN qty ELSE -qty END AS q
    FROM ledger WHERE saletype IN ('采购入库', '销退验入', '销售出库', '采退出库')
),
net AS (
    SELECT p.goodsid, p.warehouseid, p.lots, p.batch, p.day, sum(m.q) AS q
    FROM pairs p JOIN moved m ON m.goodsid = p.goodsid AND m.warehouseid = p.warehouseid AND m.lots = p.lots AND m.batch = p.batch
         AND m.day > p.prev_day AND m.day <= p.day
    GROUP BY ALL
)
SELECT p.goodsid, p.warehouseid, p.lots, p.batch, p.day, p.prev_day, p.opening, p.qty AS closing,
       coalesce(n.q, 0) AS net_in, p.qty - p.opening - coalesce(n.q, 0) AS gap
FROM pairs p LEFT JOIN net n USING (goodsid, warehouseid, lots, batch, day)
WHERE p.prev_day IS NOT NULL
