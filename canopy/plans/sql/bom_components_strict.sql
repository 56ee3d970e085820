-- Every use strictly inside FG00-000000.
WITH RECURSIVE walk(part_id, part_name, hierarchy) AS (
    SELECT part_id, part_name, [part_id] FROM part_links WHERE assembly_id IS NULL
    UNION ALL
    SELECT l.part_id, l.part_name, list_append(w.hierarchy, l.part_id)
    FROM walk w JOIN part_links l ON l.assembly_id = w.part_id
    WHERE NOT list_contains(w.hierarchy, l.part_id)
)
SELECT part_id, part_name FROM walk WHERE list_contains(hierarchy, 'FG00-000000') AND part_id <> 'FG00-000000'
