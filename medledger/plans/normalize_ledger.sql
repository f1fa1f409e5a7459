-- Movements renamed to fact columns, signed and truncated, with month keys.
SELECT saledtlid, saleid, saletype, customerid, goodsid, warehouseid, goodsunit,
       CAST(price AS DOUBLE) AS price,
       CAST(CASE WHEN saletype IN ('销退验入', '采退出库') THEN -trunc(qty) ELSE trunc(qty) END AS INTEGER) AS goodsqty,
       CAST(CASE WHEN saletype IN ('销退验入', '采退出库') THEN -trunc(amount) ELSE trunc(amount) END AS DOUBLE) AS money,
       lots, batch, expiry AS latestdate, salerid, day AS cfr_date,
       strftime(day, '%Y%m') AS cfr_month, strftime(day, '%Y-%m') AS nowmonth,
       strftime(CAST(date_trunc('month', day) - INTERVAL 1 MONTH AS DATE), '%Y-%m') AS lastmonth,
       CAST(trunc(balance_qty) AS INTEGER) AS surplusqty
FROM ledger
