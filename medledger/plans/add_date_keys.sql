-- Date keys of every distinct ledger day.
SELECT day, strftime(day, '%Y-%m-%d') AS ymd, strftime(day, '%Y-%m') AS ym, strftime(day, '%Y%m') AS ym_compact,
       strftime(CAST(date_trunc('month', day) - INTERVAL 1 MONTH AS DATE), '%Y-%m') AS last_ym
FROM (SELECT DISTINCT day FROM ledger)
