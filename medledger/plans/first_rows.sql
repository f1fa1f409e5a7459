-- The 100 largest movements by amount.
SELECT saledtlid, goodsid, saletype, day, amount FROM ledger
ORDER BY amount DESC NULLS LAST, saledtlid ASC LIMIT 100
