-- Stock rows keyed by goods, warehouse, lot, batch and day, joined without a separator.
SELECT CAST(goodsid AS VARCHAR) || CAST(warehouseid AS VARCHAR) || lots || batch || strftime(day, '%Y-%m-%d') AS rowkey,
       goodsid, warehouseid, qty, amount, lots, batch, expiry, day
FROM stock
