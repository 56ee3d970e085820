-- Position of D500 on each path through it and the node's distance below D500.
WITH RECURSIVE walk(id, name, hierarchy) AS (
    SELECT id, name, [id] FROM cost_centers WHERE parentid IS NULL
    UNION ALL
    SELECT c.id, c.name, list_append(w.hierarchy, c.id)
    FROM walk w JOIN cost_centers c ON c.parentid = w.id
    WHERE NOT list_contains(w.hierarchy, c.id)
)
SELECT id, CAST(list_position(hierarchy, 'D500') - 1 AS INTEGER) AS x_pos,
       CAST(len(hierarchy) - list_position(hierarchy, 'D500') AS INTEGER) AS levels_below
FROM walk WHERE list_contains(hierarchy, 'D500')
