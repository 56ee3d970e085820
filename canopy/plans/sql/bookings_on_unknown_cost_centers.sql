-- Bookings on a NULL cost center or one that ends no path.
WITH RECURSIVE walk(id, name, hierarchy) AS (
    SELECT id, name, [id] FROM cost_centers WHERE parentid IS NULL
    UNION ALL
    SELECT c.id, c.name, list_append(w.hierarchy, c.id)
    FROM walk w JOIN cost_centers c ON c.parentid = w.id
    WHERE NOT list_contains(w.hierarchy, c.id)
)
SELECT c.* FROM costs c WHERE c.costcenterid IS NULL OR c.costcenterid NOT IN (SELECT id FROM walk)
