-- Change records that cannot be applied, with the first reason that applies.
WITH rec AS (
    SELECT DISTINCT topic, "partition", "offset", key, value,
           CASE WHEN json_valid(value) THEN value END AS jv, CASE WHEN json_valid(key) THEN key END AS jk
    FROM change_log
),
checked AS (
    SELECT *,
        value IS NOT NULL AND json_valid(value)
            AND coalesce(json_type(jv, '$.op') = 'VARCHAR', false)
            AND coalesce(json_type(jv, '$.source') = 'OBJECT', false)
            AND coalesce(json_type(jv, '$.source.name') = 'VARCHAR', false)
            AND coalesce(json_type(jv, '$.source.table') = 'VARCHAR', false) AS well_formed,
        key IS NOT NULL AND json_valid(key) AS key_json
    FROM rec
),
keyed AS (
    SELECT *,
        key_json AND json_type(jk) = 'OBJECT' AND len(json_keys(jk)) > 0
            AND NOT list_contains(list_transform(json_keys(jk), lambda k: json_type(jk, '$."' || k || '"')), 'NULL') AS good_key
    FROM checked
)
SELECT topic, "partition", "offset",
       CASE WHEN value IS NULL THEN 'tombstone'
            WHEN NOT well_formed THEN 'malformed'
            WHEN NOT coalesce(good_key, false) THEN 'no_key'
            WHEN json_extract_string(jv, '$.source.name') != 'erp' THEN 'unrouted'
            WHEN lower(json_extract_string(jv, '$.op')) NOT IN ('c', 'r', 'u', 'd') THEN 'unknown_op'
       END AS reason
FROM keyed
WHERE value IS NULL OR NOT well_formed OR NOT coalesce(good_key, false)
   OR json_extract_string(jv, '$.source.name') != 'erp'
   OR lower(json_extract_string(jv, '$.op')) NOT IN ('c', 'r', 'u', 'd')
