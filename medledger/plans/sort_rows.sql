-- All movements by product, then movement id.
SELECT saledtlid, goodsid, saletype, day, qty, amount FROM ledger
ORDER BY goodsid ASC NULLS FIRST, saledtlid ASC NULLS FIRST
