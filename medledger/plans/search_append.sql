-- One document per wholesale row: its cells as a JSON object with names in ascending order.
SELECT '{' || string_agg(to_json(k) || ':' || to_json(v), ',' ORDER BY k) || '}' AS body
FROM (
    SELECT rowkey, unnest(map_keys(cells)) AS k, unnest(map_values(cells)) AS v FROM wholesale_cells
)
GROUP BY rowkey
