-- Rows that end no chain from a root.
WITH RECURSIVE walk(id, name, hierarchy) AS (
    SELECT id, name, [id] FROM cost_centers WHERE parentid IS NULL
    UNION ALL
    SELECT c.id, c.name, list_append(w.hierarchy, c.id)
    FROM walk w JOIN cost_centers c ON c.parentid = w.id
    WHERE NOT list_contains(w.hierarchy, c.id)
)
SELECT r.id, r.name, r.parentid FROM cost_centers r
WHERE r.parentid IS NOT NULL AND r.parentid NOT IN (SELECT id FROM walk)
