-- Paths whose last id is no row's parent.
WITH RECURSIVE walk(id, name, hierarchy) AS (
    SELECT id, name, [id] FROM cost_centers WHERE parentid IS NULL
    UNION ALL
    SELECT c.id, c.name, list_append(w.hierarchy, c.id)
    FROM walk w JOIN cost_centers c ON c.parentid = w.id
    WHERE NOT list_contains(w.hierarchy, c.id)
)
SELECT id, name, CAST(len(hierarchy) AS INTEGER) AS depth FROM walk
WHERE id NOT IN (SELECT parentid FROM cost_centers WHERE parentid IS NOT NULL)
