-- Every element of the paths of cost centers named 'Electricity', 0-based from the root.
WITH RECURSIVE walk(id, name, hierarchy) AS (
    SELECT id, name, [id] FROM cost_centers WHERE parentid IS NULL
    UNION ALL
    SELECT c.id, c.name, list_append(w.hierarchy, c.id)
    FROM walk w JOIN cost_centers c ON c.parentid = w.id
    WHERE NOT list_contains(w.hierarchy, c.id)
)
SELECT id, name, hierarchy[i + 1] AS value, CAST(i AS INTEGER) AS pos
FROM walk, range(0, len(hierarchy)) r(i) WHERE name = 'Electricity'
