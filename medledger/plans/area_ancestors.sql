-- Full ancestor chain of every place; null when the chain breaks or loops.
WITH RECURSIVE walk(id, cur, path, depth, visited) AS (
    SELECT id, id, [name], 0, [id] FROM area
    UNION ALL
    SELECT w.id, a.pid, list_prepend(p.name, w.path), w.depth + 1, list_append(w.visited, a.pid)
    FROM walk w JOIN area a ON a.id = w.cur JOIN area p ON p.id = a.pid
    WHERE a.pid != 0 AND NOT list_contains(w.visited, a.pid)
),
deepest AS (
    SELECT id, arg_max(cur, depth) AS cur, arg_max(path, depth) AS path, max(depth) AS depth FROM walk GROUP BY id
)
SELECT d.id, a.name,
       CASE WHEN r.pid = 0 THEN CAST(d.depth AS INTEGER) END AS depth,
       CASE WHEN r.pid = 0 THEN d.cur END AS root_id,
       CASE WHEN r.pid = 0 THEN r.name END AS root_name,
       CASE WHEN r.pid = 0 THEN d.path END AS path
FROM deepest d JOIN area a ON a.id = d.id JOIN area r ON r.id = d.cur
