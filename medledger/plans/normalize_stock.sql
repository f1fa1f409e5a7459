-- Stock snapshots renamed to fact columns.
SELECT goodsid, warehouseid, CAST(trunc(qty) AS INTEGER) AS surplusqty, CAST(amount AS DOUBLE) AS money,
       lots, batch, expiry AS latestdate, day AS cfr_date, strftime(day, '%Y-%m') AS cfr_month
FROM stock
