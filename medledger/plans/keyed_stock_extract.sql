-- Stock rows from 2018-01-01 on with a row key of goods, warehouse, lot, batch and day.
SELECT CAST(goodsid AS VARCHAR) || CAST(warehouseid AS VARCHAR) || lots || batch || strftime(day, '%Y-%m-%d') AS rowkey,
       goodsid, warehouseid, CAST(trunc(qty) AS INTEGER) AS surplusqty, CAST(amount AS DOUBLE) AS money, lots, batch,
       expiry AS latestdate, day AS cfr_date
FROM stock WHERE day >= DATE '2018-01-01'
