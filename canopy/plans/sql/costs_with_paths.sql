-- Bookings joined to each path ending at their cost center.
WITH RECURSIVE walk(id, name, hierarchy) AS (
    SELECT id, name, [id] FROM cost_centers WHERE parentid IS NULL
    UNION ALL
    SELECT c.id, c.name, list_append(w.hierarchy, c.id)
    FROM walk w JOIN cost_centers c ON c.parentid = w.id
    WHERE NOT list_contains(w.hierarchy, c.id)
)
SELECT c.id, c.date, c.amount, c.costcenterid, c.description, w.hierarchy,
       CAST(len(w.hierarchy) AS INTEGER) AS depth, w.hierarchy[2] AS division, w.hierarchy[3] AS department
FROM costs c JOIN walk w ON c.costcenterid = w.id
