-- Closure table of the cost center paths with 1-based depths.
WITH RECURSIVE walk(id, name, hierarchy) AS (
    SELECT id, name, [id] FROM cost_centers WHERE parentid IS NULL
    UNION ALL
    SELECT c.id, c.name, list_append(w.hierarchy, c.id)
    FROM walk w JOIN cost_centers c ON c.parentid = w.id
    WHERE NOT list_contains(w.hierarchy, c.id)
)
SELECT id, hierarchy[i] AS ancestor, CAST(i AS INTEGER) AS ancestor_depth, CAST(len(hierarchy) AS INTEGER) AS node_depth
FROM walk, range(1, len(hierarchy) + 1) r(i)
