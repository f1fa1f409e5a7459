-- Net sales per day and warehouse; a movement delivered again counts once.
WITH once AS (
    SELECT DISTINCT saledtlid, saletype, day, warehouseid, qty, amount, CASE saletype WHEN '销售出库' THEN 1 ELSE -1 END AS sign
    FROM ledger WHERE saletype IN ('销售出库', '销退验入')
)
SELECT day, warehouseid, sum(qty * sign) AS qty, sum(amount * sign) AS money, count(*) AS movements FROM once GROUP BY day, warehouseid
