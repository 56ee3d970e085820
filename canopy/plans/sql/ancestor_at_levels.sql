-- Depth and depth-2 and depth-3 ancestors of each path.
WITH RECURSIVE walk(id, name, hierarchy) AS (
    SELECT id, name, [id] FROM cost_centers WHERE parentid IS NULL
    UNION ALL
    SELECT c.id, c.name, list_append(w.hierarchy, c.id)
    FROM walk w JOIN cost_centers c ON c.parentid = w.id
    WHERE NOT list_contains(w.hierarchy, c.id)
)
SELECT id, CAST(len(hierarchy) AS INTEGER) AS depth, hierarchy[2] AS division, hierarchy[3] AS department FROM walk
