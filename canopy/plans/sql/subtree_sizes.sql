-- Number of paths through every id on some path.
WITH RECURSIVE walk(id, name, hierarchy) AS (
    SELECT id, name, [id] FROM cost_centers WHERE parentid IS NULL
    UNION ALL
    SELECT c.id, c.name, list_append(w.hierarchy, c.id)
    FROM walk w JOIN cost_centers c ON c.parentid = w.id
    WHERE NOT list_contains(w.hierarchy, c.id)
)
SELECT e AS id, CAST(count(*) AS BIGINT) AS size FROM (SELECT unnest(hierarchy) AS e FROM walk) GROUP BY e
