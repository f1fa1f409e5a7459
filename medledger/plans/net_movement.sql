-- Net sales and net purchases per product and month.
SELECT goodsid, strftime(day, '%Y-%m') AS month,
       CAST(sum(CASE WHEN saletype = '销售出库' THEN qty WHEN saletype = '销退验入' THEN -qty ELSE 0 END) AS DECIMAL(38, 4)) AS net_sales,
       CAST(sum(CASE WHEN saletype = '采购入库' THEN qty WHEN saletype = '采退出库' THEN -qty ELSE 0 END) AS DECIMAL(38, 4)) AS net_purchases
FROM ledger
WHERE saletype IN ('销售出库', '销退验入', '采购入库', '采退出库')
GROUP BY 1, 2
