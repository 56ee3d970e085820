-- Bookings credited to every id on the paths ending at their cost center, per booking month.
WITH RECURSIVE walk(id, name, hierarchy) AS (
    SELECT id, name, [id] FROM cost_centers WHERE parentid IS NULL
    UNION ALL
    SELECT c.id, c.name, list_append(w.hierarchy, c.id)
    FROM walk w JOIN cost_centers c ON c.parentid = w.id
    WHERE NOT list_contains(w.hierarchy, c.id)
)
SELECT e AS id, month, CAST(sum(amount) AS DECIMAL(28,2)) AS total
FROM (SELECT unnest(w.hierarchy) AS e, CAST(date_trunc('month', c.date) AS DATE) AS month, c.amount
      FROM costs c JOIN walk w ON c.costcenterid = w.id)
GROUP BY e, month
