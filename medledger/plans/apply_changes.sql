-- Cell state after applying valid change records: last write per cell after the row's last delete.
WITH rec AS (
    SELECT DISTINCT topic, "partition", "offset", key, value,
           CASE WHEN json_valid(value) THEN value END AS jv, CASE WHEN json_valid(key) THEN key END AS jk
    FROM change_log
),
valid AS (
    SELECT *, lower(json_extract_string(jv, '$.op')) AS op,
           lower(json_extract_string(jv, '$.source.table')) AS target
    FROM rec
    WHERE value IS NOT NULL AND json_valid(value)
      AND json_type(jv, '$.op') = 'VARCHAR' AND json_type(jv, '$.source') = 'OBJECT'
      AND json_type(jv, '$.source.name') = 'VARCHAR' AND json_type(jv, '$.source.table') = 'VARCHAR'
      AND key IS NOT NULL AND json_valid(key) AND json_type(jk) = 'OBJECT' AND len(json_keys(jk)) > 0
      AND NOT list_contains(list_transform(json_keys(jk), lambda k: json_type(jk, '$."' || k || '"')), 'NULL')
      AND json_extract_string(jv, '$.source.name') = 'erp'
      AND lower(json_extract_string(jv, '$.op')) IN ('c', 'r', 'u', 'd')
),
keyed AS (
    SELECT *, array_to_string(list_transform(list_sort(json_keys(jk)),
                                             lambda k: json_extract_string(jk, '$."' || k || '"')), '|') AS rowkey
    FROM valid
),
cells AS (
    SELECT k.topic, k."partition", k."offset", k.target, k.rowkey, lower(c) AS col, c AS orig,
           CASE WHEN json_type(k.jv, '$.after."' || c || '"') = 'VARCHAR'
                THEN json_extract_string(k.jv, '$.after."' || c || '"')
                ELSE CAST(json_extract(k.jv, '$.after."' || c || '"') AS VARCHAR) END AS val
    FROM keyed k,
         unnest(CASE WHEN json_type(k.jv, '$.after') = 'OBJECT' THEN json_keys(k.jv, '$.after') ELSE [] END) AS t(c)
    WHERE k.op IN ('c', 'r', 'u')
),
record_cells AS (
    SELECT topic, "partition", "offset", target, rowkey, col, arg_max(val, orig) AS val
    FROM cells
    WHERE NOT (target = 't_customer' AND col = 'photo')
    GROUP BY ALL
),
last_write AS (
    SELECT target, rowkey, col, arg_max(val, ("partition", "offset")) AS val, max(("partition", "offset")) AS at
    FROM record_cells GROUP BY ALL
),
last_delete AS (
    SELECT target, rowkey, max(("partition", "offset")) AS at FROM keyed WHERE op = 'd' GROUP BY ALL
)
SELECT w.target, w.rowkey, w.col AS "column", w.val AS value
FROM last_write w LEFT JOIN last_delete d ON d.target = w.target AND d.rowkey = w.rowkey
WHERE d.at IS NULL OR w.at > d.at
