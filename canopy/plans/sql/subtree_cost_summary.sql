-- Path count, strict booking count and totals of D500.
WITH RECURSIVE walk(id, name, hierarchy) AS (
    SELECT id, name, [id] FROM cost_centers WHERE parentid IS NULL
    UNION ALL
    SELECT c.id, c.name, list_append(w.hierarchy, c.id)
    FROM walk w JOIN cost_centers c ON c.parentid = w.id
    WHERE NOT list_contains(w.hierarchy, c.id)
),
through AS (SELECT * FROM walk WHERE list_contains(hierarchy, 'D500')),
pairs AS (SELECT t.id AS node, c.amount FROM through t JOIN costs c ON c.costcenterid = t.id)
SELECT (SELECT CAST(count(*) AS BIGINT) FROM through) AS subtree_rows,
       CAST(count(*) FILTER (WHERE node <> 'D500') AS BIGINT) AS strict_rows,
       CAST(sum(amount) FILTER (WHERE node <> 'D500') AS DECIMAL(28,2)) AS strict_total,
       CAST(sum(amount) AS DECIMAL(28,2)) AS inclusive_total
FROM pairs
