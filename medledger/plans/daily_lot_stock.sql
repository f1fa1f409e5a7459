-- Stock summed per lot key and day.
SELECT goodsid, lots, batch, day, CAST(sum(qty) AS DECIMAL(38, 4)) AS qty FROM stock GROUP BY 1, 2, 3, 4
