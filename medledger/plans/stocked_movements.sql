-- Movements paired with stock rows of the same lot key, warehouse and day.
SELECT l.goodsid, l.lots, l.batch, l.warehouseid, l.day, l.saledtlid, l.saletype, l.qty AS movement_qty, s.qty AS stock_qty
FROM ledger l JOIN stock s
  ON s.goodsid = l.goodsid AND s.lots = l.lots AND s.batch = l.batch AND s.warehouseid = l.warehouseid AND s.day = l.day
