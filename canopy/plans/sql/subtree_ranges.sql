-- Depth-first numbers of the distinct paths, and the highest number among those that begin with each.
WITH RECURSIVE walk(id, name, hierarchy) AS (
    SELECT id, name, [id] FROM cost_centers WHERE parentid IS NULL
    UNION ALL
    SELECT c.id, c.name, list_append(w.hierarchy, c.id)
    FROM walk w JOIN cost_centers c ON c.parentid = w.id
    WHERE NOT list_contains(w.hierarchy, c.id)
),
numbered AS (SELECT hierarchy, row_number() OVER (ORDER BY hierarchy) AS n FROM (SELECT DISTINCT hierarchy FROM walk))
SELECT a.hierarchy[-1] AS id, a.hierarchy, a.n AS range_start, max(b.n) AS range_end
FROM numbered a JOIN numbered b ON b.hierarchy[:len(a.hierarchy)] = a.hierarchy
GROUP BY a.hierarchy, a.n
