-- Paths under D500 led by the anchor row's parent.
WITH RECURSIVE walk(id, name, hierarchy) AS (
    SELECT id, name, CASE WHEN parentid IS NULL THEN [id] ELSE [parentid, id] END FROM cost_centers WHERE id = 'D500'
    UNION ALL
    SELECT c.id, c.name, list_append(w.hierarchy, c.id)
    FROM walk w JOIN cost_centers c ON c.parentid = w.id
    WHERE NOT list_contains(w.hierarchy, c.id)
)
SELECT id, name, hierarchy FROM walk
