-- Packs to order on 2019-10-20 where usable stock is below a third of the net sales of July to September.
WITH sold AS (
    SELECT goodsid, sum(CASE WHEN saletype = '销售出库' THEN qty ELSE -qty END) AS sold
    FROM (SELECT DISTINCT saledtlid, goodsid, saletype, qty FROM ledger
          WHERE day >= DATE '2019-07-01' AND day < DATE '2019-10-01' AND saletype IN ('销售出库', '销退验入'))
    GROUP BY 1
),
held AS (
    SELECT goodsid, sum(qty) AS onhand
    FROM (SELECT DISTINCT * FROM stock WHERE day = (SELECT max(day) FROM stock WHERE day <= DATE '2019-10-20'))
    WHERE expiry IS NULL OR expiry >= DATE '2019-10-20' GROUP BY 1
),
packs AS (
    SELECT g.goodsid, r.rate, r.pack_unit
    FROM goods g JOIN unit_rates r ON r.goodsid = g.goodsid AND r.base_unit = g.goodsunit
    WHERE r.rate IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY g.goodsid ORDER BY r.rate DESC, r.pack_unit DESC) = 1
),
suppliers AS (
    SELECT goodsid, customerid FROM ledger
    WHERE saletype = '采购入库' AND day <= DATE '2019-10-20' AND customerid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY goodsid ORDER BY day DESC, saledtlid DESC) = 1
),
short AS (
    SELECT s.goodsid, u.customerid AS supplierid, s.sold, coalesce(h.onhand, 0) AS onhand,
           CASE WHEN p.rate > 0 THEN p.pack_unit ELSE g.goodsunit END AS unit, CASE WHEN p.rate > 0 THEN p.rate ELSE 1 END AS pack
    FROM sold s LEFT JOIN held h USING (goodsid) LEFT JOIN packs p USING (goodsid) LEFT JOIN goods g USING (goodsid)
         LEFT JOIN suppliers u USING (goodsid)
    WHERE s.sold > 0 AND s.sold > 3 * coalesce(h.onhand, 0)
),
counted AS (
    SELECT *, (CAST((sold - 3 * onhand) * 10000 AS HUGEINT) + CAST(pack * 30000 AS HUGEINT) - 1) // CAST(pack * 30000 AS HUGEINT) AS packs
    FROM short
)
SELECT goodsid, supplierid, CAST(sold AS DECIMAL(38, 4)) AS sold, CAST(onhand AS DECIMAL(38, 4)) AS onhand, unit,
       CAST(packs AS BIGINT) AS packs, CAST(CAST(packs AS DECIMAL(18, 0)) * CAST(pack AS DECIMAL(18, 4)) AS DECIMAL(38, 4)) AS orderqty
FROM counted
