-- Stock rows of the latest stock day.
SELECT * FROM stock WHERE day = (SELECT max(day) FROM stock)
