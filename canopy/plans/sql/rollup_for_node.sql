-- Inclusive total of D500; no row when nothing is credited.
WITH RECURSIVE walk(id, name, hierarchy) AS (
    SELECT id, name, [id] FROM cost_centers WHERE parentid IS NULL
    UNION ALL
    SELECT c.id, c.name, list_append(w.hierarchy, c.id)
    FROM walk w JOIN cost_centers c ON c.parentid = w.id
    WHERE NOT list_contains(w.hierarchy, c.id)
)
SELECT 'D500' AS id, CAST(sum(c.amount) AS DECIMAL(28,2)) AS total
FROM costs c JOIN walk w ON c.costcenterid = w.id
WHERE list_contains(w.hierarchy, 'D500')
HAVING count(*) > 0
