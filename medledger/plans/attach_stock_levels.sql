-- Each movement with its product's closing stock of its month and of the month before.
WITH months AS (
    SELECT unnest(generate_series(date_trunc('month', min(day)), date_trunc('month', max(day)), INTERVAL 1 MONTH)) AS m
    FROM stock
),
calendar AS (
    SELECT DISTINCT d FROM (SELECT last_day(CAST(m AS DATE)) AS d FROM months UNION ALL SELECT max(day) FROM stock)
),
closing AS (
    SELECT s.goodsid, strftime(s.day, '%Y-%m') AS ym, sum(CAST(trunc(s.qty) AS BIGINT)) AS q
    FROM stock s JOIN calendar c ON s.day = c.d
    GROUP BY 1, 2
)
SELECT l.saledtlid, l.goodsid, l.day, l.saletype, l.qty,
       CAST(coalesce(cur.q, 0) AS BIGINT) AS nowqty, CAST(coalesce(prev.q, 0) AS BIGINT) AS lastqty
FROM ledger l
LEFT JOIN closing cur ON cur.goodsid = l.goodsid AND cur.ym = strftime(l.day, '%Y-%m')
LEFT JOIN closing prev ON prev.goodsid = l.goodsid
    AND prev.ym = strftime(CAST(date_trunc('month', l.day) - INTERVAL 1 MONTH AS DATE), '%Y-%m')
