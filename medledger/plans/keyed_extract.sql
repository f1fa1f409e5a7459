-- Unsigned movements from 2018-01-01 on with a row key of goods, warehouse, lot, batch and day.
SELECT CAST(goodsid AS VARCHAR) || CAST(warehouseid AS VARCHAR) || lots || batch || strftime(day, '%Y-%m-%d') AS rowkey,
       saledtlid, saleid, saletype, customerid, goodsid, warehouseid, goodsunit, CAST(price AS DOUBLE) AS price,
       CAST(trunc(qty) AS INTEGER) AS goodsqty, CAST(amount AS DOUBLE) AS money, lots, batch, expiry AS latestdate,
       salerid, day AS cfr_date, CAST(trunc(balance_qty) AS INTEGER) AS surplusqty
FROM ledger WHERE day >= DATE '2018-01-01'
