-- Per product and closing date (month ends plus the latest stock day), summed per-row truncated stock.
WITH months AS (
    SELECT unnest(generate_series(date_trunc('month', min(day)), date_trunc('month', max(day)), INTERVAL 1 MONTH)) AS m
    FROM stock
),
calendar AS (
    SELECT DISTINCT d FROM (SELECT last_day(CAST(m AS DATE)) AS d FROM months UNION ALL SELECT max(day) FROM stock)
)
SELECT s.goodsid, s.day AS cfr_date, strftime(s.day, '%Y-%m') AS cfr_month,
       CAST(sum(CAST(trunc(s.qty) AS BIGINT)) AS BIGINT) AS surplusqty
FROM stock s JOIN calendar c ON s.day = c.d
GROUP BY 1, 2, 3
