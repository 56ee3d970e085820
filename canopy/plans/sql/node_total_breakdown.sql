-- Own, strict and inclusive totals of every id on some path.
WITH RECURSIVE walk(id, name, hierarchy) AS (
    SELECT id, name, [id] FROM cost_centers WHERE parentid IS NULL
    UNION ALL
    SELECT c.id, c.name, list_append(w.hierarchy, c.id)
    FROM walk w JOIN cost_centers c ON c.parentid = w.id
    WHERE NOT list_contains(w.hierarchy, c.id)
),
credited AS (
    SELECT w.hierarchy, c.amount, len(w.hierarchy) AS n
    FROM walk w LEFT JOIN costs c ON c.costcenterid = w.id
),
elems AS (SELECT hierarchy[i] AS id, i = n AS own, amount FROM credited, range(1, n + 1) r(i))
SELECT id,
       CAST(sum(amount) FILTER (WHERE own) AS DECIMAL(28,2)) AS own_total,
       CAST(sum(amount) FILTER (WHERE NOT own) AS DECIMAL(28,2)) AS strict_total,
       CAST(sum(amount) AS DECIMAL(28,2)) AS inclusive_total
FROM elems GROUP BY id
