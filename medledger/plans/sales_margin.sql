-- Gross profit per product and month, with lots at their cost on receipt.
WITH once AS (
    SELECT DISTINCT saledtlid, saletype, goodsid, lots, batch, day, qty, amount FROM ledger
),
costs AS (
    SELECT goodsid, lots, batch, CAST(sum(amount) AS DOUBLE) / CAST(sum(qty) AS DOUBLE) AS unit
    FROM once WHERE saletype = '采购入库' AND amount IS NOT NULL GROUP BY ALL HAVING sum(qty) > 0
),
sold AS (
    SELECT goodsid, strftime(day, '%Y-%m') AS month, CASE saletype WHEN '销售出库' THEN 1 ELSE -1 END AS sign, qty, amount, unit,
           amount IS NOT NULL AND unit IS NOT NULL AS known
    FROM once LEFT JOIN costs USING (goodsid, lots, batch) WHERE saletype IN ('销售出库', '销退验入')
),
summed AS (
    SELECT goodsid, month, coalesce(sum(amount * sign) FILTER (known), 0) AS revenue,
           coalesce(sum(CAST(qty AS DOUBLE) * sign * unit) FILTER (known), 0) AS cost, count(*) FILTER (NOT known) AS uncosted
    FROM sold GROUP BY ALL
)
SELECT goodsid, month, revenue, cost, CAST(revenue AS DOUBLE) - cost AS profit, uncosted FROM summed
