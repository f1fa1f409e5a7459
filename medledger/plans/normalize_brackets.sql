-- Product text trimmed of control characters, full-width round brackets as ASCII.
SELECT goodsid,
       replace(replace(regexp_replace(regexp_replace(goodsname, '^[\x00-\x20]+', ''), '[\x00-\x20]+$', ''), '（', '('), '）', ')') AS goodsname,
       replace(replace(regexp_replace(regexp_replace(goodsspetype, '^[\x00-\x20]+', ''), '[\x00-\x20]+$', ''), '（', '('), '）', ')') AS goodsspetype,
       replace(replace(regexp_replace(regexp_replace(goodsunit, '^[\x00-\x20]+', ''), '[\x00-\x20]+$', ''), '（', '('), '）', ')') AS goodsunit,
       replace(replace(regexp_replace(regexp_replace(vendorname, '^[\x00-\x20]+', ''), '[\x00-\x20]+$', ''), '（', '('), '）', ')') AS vendorname,
       replace(replace(regexp_replace(regexp_replace(approvedno, '^[\x00-\x20]+', ''), '[\x00-\x20]+$', ''), '（', '('), '）', ')') AS approvedno,
       goodstype
FROM goods
