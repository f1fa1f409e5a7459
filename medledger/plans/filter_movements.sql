-- Movements of the four types from 2019-07-01 up to, not including, 2019-10-01.
SELECT * FROM ledger
WHERE saletype IN ('销售出库', '销退验入', '采购入库', '采退出库')
  AND day >= DATE '2019-07-01' AND day < DATE '2019-10-01'
