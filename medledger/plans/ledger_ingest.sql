-- Valid movements, one per movement id, with their month.
SELECT DISTINCT *, strftime(day, '%Y%m') AS month FROM ledger
WHERE saledtlid IS NOT NULL AND goodsid IS NOT NULL AND warehouseid IS NOT NULL AND saletype IS NOT NULL
  AND qty IS NOT NULL AND day IS NOT NULL AND qty > 0
