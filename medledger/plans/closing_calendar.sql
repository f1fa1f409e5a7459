-- Every month's last day from the first to the last stock month, plus the latest stock day.
WITH months AS (
    SELECT unnest(generate_series(date_trunc('month', min(day)), date_trunc('month', max(day)), INTERVAL 1 MONTH)) AS m
    FROM stock
)
SELECT DISTINCT d AS date FROM (SELECT last_day(CAST(m AS DATE)) AS d FROM months UNION ALL SELECT max(day) FROM stock)
