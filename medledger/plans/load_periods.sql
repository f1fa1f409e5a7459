-- Month bounds, yesterday and its month keys of every distinct ledger day.
SELECT day AS as_of,
       CAST(date_trunc('month', day) AS DATE) AS month_start,
       last_day(day) AS month_end,
       CAST(day - INTERVAL 1 DAY AS DATE) AS yesterday,
       strftime(CAST(day - INTERVAL 1 DAY AS DATE), '%Y-%m') AS yesterday_month,
       strftime(CAST(day - INTERVAL 1 DAY AS DATE), '%Y%m') AS yesterday_ym,
       strftime(CAST(CAST(day - INTERVAL 1 DAY AS DATE) - INTERVAL 2 MONTH AS DATE), '%Y-%m') AS three_month_start
FROM (SELECT DISTINCT day FROM ledger)
