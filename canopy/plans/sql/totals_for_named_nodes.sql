-- Inclusive totals of ids with a path named 'Management'.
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
)
SELECT n.id, CAST(t.total AS DECIMAL(28,2)) AS total
FROM (SELECT DISTINCT id FROM walk WHERE name = 'Management') n LEFT JOIN totals t ON t.id = n.id
