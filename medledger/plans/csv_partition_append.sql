-- Dated wholesale lines with their month partition.
WITH c AS (
    SELECT rowkey, cells['ID'] AS id_, cells['WAREID'] AS ware, cells['CUSTOMID'] AS cust, cells['MAKEDATE'] AS make,
           coalesce(TRY_CAST(nullif(cells['WHLPRICE'], 'null') AS DOUBLE), 0) AS whl,
           coalesce(TRY_CAST(nullif(cells['PURPRICE'], 'null') AS DOUBLE), 0) AS pur,
           coalesce(TRY_CAST(trunc(coalesce(TRY_CAST(nullif(cells['WAREQTY'], 'null') AS DOUBLE), 0)) AS INTEGER), 0) AS q
    FROM wholesale_cells
)
SELECT q AS wareqty, replace(substring(make, 1, 10), '-', '') AS sdate, '2000' || ware AS goodsid, '2000' || cust AS customerid,
       replace(substring(make, 1, 10), '-', '') || id_ || '2000' AS rowkey, '2000' AS accountid, '1' AS jobdtlstatus,
       whl * q AS amount, (whl - pur) * q AS taxmoney, (whl - pur) * q AS checkgrossprofit,
       substring(replace(substring(make, 1, 10), '-', ''), 1, 6) AS pardate
FROM c WHERE length(make) >= 10
