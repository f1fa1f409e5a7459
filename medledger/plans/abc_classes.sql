-- ABC classes by net sales money from 2019-07-01 to before 2019-10-20: A while the products ranked before
-- hold under 80% of positive net sales, B under 95%, else C; products without positive net sales are C.
WITH net AS (
    SELECT goodsid,
           CAST(sum(CASE WHEN saletype = '销售出库' THEN amount ELSE -amount END) AS DECIMAL(38, 2)) AS net_amount
    FROM (SELECT DISTINCT saledtlid, goodsid, saletype, amount, day FROM ledger)
    WHERE day >= DATE '2019-07-01' AND day < DATE '2019-10-20' AND saletype IN ('销售出库', '销退验入')
    GROUP BY 1
),
ranked AS (
    SELECT goodsid, net_amount,
           row_number() OVER (ORDER BY net_amount DESC, goodsid) AS sales_rank,
           sum(net_amount) OVER (ORDER BY net_amount DESC, goodsid ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
               AS cum,
           sum(net_amount) OVER () AS total
    FROM net
    WHERE net_amount > 0
)
SELECT n.goodsid, g.goodsname, n.net_amount, r.sales_rank,
       CAST(r.cum AS DOUBLE) / CAST(r.total AS DOUBLE) AS cum_share,
       CASE WHEN r.sales_rank IS NULL THEN 'C'
            WHEN r.cum - n.net_amount < 0.80 * r.total THEN 'A'
            WHEN r.cum - n.net_amount < 0.95 * r.total THEN 'B'
            ELSE 'C' END AS abc_class,
       DATE '2019-10-20' AS as_of
FROM net n
LEFT JOIN ranked r ON r.goodsid = n.goodsid
LEFT JOIN goods g ON g.goodsid = n.goodsid
