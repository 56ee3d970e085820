-- Inclusive totals of depth-2 ids with the smallest name of their depth-2 paths.
WITH RECURSIVE walk(id, name, hierarchy) AS (
    SELECT id, name, [id] FROM cost_centers WHERE parentid IS NULL
    UNION ALL
    SELECT c.id, c.name, list_append(w.hierarchy, c.id)
    FROM walk w JOIN cost_centers c ON c.parentid = w.id
    WHERE NOT list_contains(w.hierarchy, c.id)
),
totals AS (
    SELECT e AS id, sum(amount) AS total
    FROM (SELECT unnest(w.hierarchy) AS e, c.amount FROM costs c JOIN walk w ON c.costcenterid = w.id)
    GROUP BY e
),
divs AS (SELECT DISTINCT hierarchy[2] AS id FROM walk WHERE len(hierarchy) >= 2),
names AS (SELECT id, min(name) AS name FROM walk WHERE len(hierarchy) = 2 GROUP BY id)
SELECT d.id, n.name, CAST(t.total AS DECIMAL(28,2)) AS total
FROM divs d LEFT JOIN names n ON n.id = d.id LEFT JOIN totals t ON t.id = d.id
