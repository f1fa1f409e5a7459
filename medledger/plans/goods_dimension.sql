-- Products with their largest pack unit and rate.
WITH m AS (
    SELECT g.goodsid, r.rate, r.pack_unit
    FROM goods g JOIN unit_rates r ON r.goodsid = g.goodsid AND r.base_unit = g.goodsunit
    WHERE r.rate IS NOT NULL
),
best AS (SELECT goodsid, max(rate) AS changel FROM m GROUP BY 1),
unit AS (
    SELECT b.goodsid, b.changel, max(m.pack_unit) AS bigunit
    FROM best b JOIN m ON m.goodsid = b.goodsid AND m.rate = b.changel
    GROUP BY 1, 2
)
SELECT g.goodsid, g.goodsname, g.goodsspetype, g.goodsunit, u.bigunit, u.changel, g.vendorname, g.approvedno, g.goodstype
FROM goods g LEFT JOIN unit u ON u.goodsid = g.goodsid
