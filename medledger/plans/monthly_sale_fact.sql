-- Movements of 2019-08, unsigned, with stock at the true month ends of August and July.
WITH month_ends AS (
    SELECT goodsid, strftime(day, '%Y-%m') AS ym, sum(CAST(trunc(qty) AS BIGINT)) AS q
    FROM stock WHERE day = last_day(day)
    GROUP BY 1, 2
)
SELECT l.saledtlid, l.saleid, l.saletype, l.customerid, l.goodsid, l.warehouseid, l.goodsunit,
       CAST(l.price AS DOUBLE) AS price, CAST(trunc(l.qty) AS INTEGER) AS goodsqty, CAST(l.amount AS DOUBLE) AS money,
       l.lots, l.batch, l.expiry AS latestdate, l.salerid, l.day AS cfr_date, strftime(l.day, '%Y%m') AS cfr_month,
       CAST(trunc(l.balance_qty) AS INTEGER) AS surplusqty,
       CAST(coalesce(cur.q, 0) AS BIGINT) AS nowqty, CAST(coalesce(prev.q, 0) AS BIGINT) AS lastqty
FROM ledger l
LEFT JOIN month_ends cur ON cur.goodsid = l.goodsid AND cur.ym = strftime(l.day, '%Y-%m')
LEFT JOIN month_ends prev ON prev.goodsid = l.goodsid
    AND prev.ym = strftime(CAST(date_trunc('month', l.day) - INTERVAL 1 MONTH AS DATE), '%Y-%m')
WHERE l.day >= DATE '2019-08-01' AND l.day < DATE '2019-09-01'
