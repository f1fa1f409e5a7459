-- Report bounds of every distinct ledger day.
SELECT day AS as_of,
       CAST(date_trunc('month', day) - INTERVAL 3 MONTH AS DATE) AS lookback_start,
       CAST(last_day(day) - INTERVAL 1 MONTH AS DATE) AS lookback_end,
       CAST(CAST(last_day(day) - INTERVAL 44 DAY AS DATE) - INTERVAL 1 MONTH AS DATE) AS slow_start,
       CAST(CAST(last_day(day) + day(day) * INTERVAL 1 DAY AS DATE) + INTERVAL 5 MONTH AS DATE) AS expiry_limit
FROM (SELECT DISTINCT day FROM ledger)
