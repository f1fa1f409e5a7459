-- Each movement once per purchase receipt of its lot, naming the receipt's supplier (其他 when unknown).
WITH receipts AS (
    SELECT r.goodsid, r.lots, r.batch, coalesce(p.name, '其他') AS suppliername
    FROM ledger r LEFT JOIN parties p ON p.side = 'supplier' AND p.id = r.customerid
    WHERE r.saletype = '采购入库'
)
SELECT l.saledtlid, l.saletype, l.goodsid, l.lots, l.batch, coalesce(r.suppliername, '其他') AS suppliername
FROM ledger l LEFT JOIN receipts r ON r.goodsid = l.goodsid AND r.lots = l.lots AND r.batch = l.batch
