-- Every change record as it is, with its day.
SELECT topic, "partition", "offset", ts, key, value, strftime(ts, '%Y%m%d') AS dt FROM change_log
