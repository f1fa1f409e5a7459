-- One document per product: the goods dimension as JSON, rate with four decimals as text.
WITH m AS (
    SELECT g.goodsid, r.rate, r.pack_unit
    FROM goods g JOIN unit_rates r ON r.goodsid = g.goodsid AND r.base_unit = g.goodsunit
    WHERE r.rate IS NOT NULL
),
best AS (SELECT goodsid, max(rate) AS changel FROM m GROUP BY 1),
unit AS (
    SELECT b.goodsid, b.changel, max(m.pack_unit) AS bigunit
    FROM best b JOIN m ON m.goodsid = b.goodsid AND m.rate = b.changel GROUP BY 1, 2
)
SELECT CAST(g.goodsid AS VARCHAR) AS id,
       CAST(json_object('goodsid', g.goodsid, 'goodsname', g.goodsname, 'goodsspetype', g.goodsspetype,
                        'goodsunit', g.goodsunit, 'bigunit', u.bigunit, 'changel', CAST(u.changel AS VARCHAR),
                        'vendorname', g.vendorname, 'approvedno', g.approvedno, 'goodstype', g.goodstype) AS VARCHAR) AS body
FROM goods g LEFT JOIN unit u ON u.goodsid = g.goodsid
