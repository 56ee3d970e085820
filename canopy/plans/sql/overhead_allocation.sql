-- Every booking split equally over the leaf paths that equal or continue a path of its cost center.
WITH RECURSIVE walk(id, name, hierarchy) AS (
    SELECT id, name, [id] FROM cost_centers WHERE parentid IS NULL
    UNION ALL
    SELECT c.id, c.name, list_append(w.hierarchy, c.id)
    FROM walk w JOIN cost_centers c ON c.parentid = w.id
    WHERE NOT list_contains(w.hierarchy, c.id)
),
paths AS (SELECT row_number() OVER () AS n, id, hierarchy FROM walk),
leaves AS (SELECT * FROM paths p WHERE NOT EXISTS (SELECT 1 FROM paths q WHERE len(q.hierarchy) > len(p.hierarchy) AND q.hierarchy[:len(p.hierarchy)] = p.hierarchy)),
own AS (SELECT costcenterid AS id, sum(amount) AS own FROM costs GROUP BY costcenterid),
pairs AS (SELECT p.n, p.id AS booked, l.n AS leaf, l.id FROM paths p JOIN leaves l ON l.hierarchy[:len(p.hierarchy)] = p.hierarchy),
shares AS (SELECT p.id, CAST(o.own AS DOUBLE) / count(*) OVER (PARTITION BY p.n) AS share FROM pairs p LEFT JOIN own o ON o.id = p.booked),
own_totals AS (SELECT l.id, CAST(sum(o.own) AS DECIMAL(28,2)) AS own_total FROM leaves l LEFT JOIN own o ON o.id = l.id GROUP BY l.id)
SELECT t.id, t.own_total, coalesce(sum(s.share), 0) AS full_total FROM own_totals t JOIN shares s ON s.id = t.id GROUP BY t.id, t.own_total
