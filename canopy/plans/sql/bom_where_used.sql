-- Every element of each path ending at STD-0001.
WITH RECURSIVE walk(part_id, part_name, hierarchy) AS (
    SELECT part_id, part_name, [part_id] FROM part_links WHERE assembly_id IS NULL
    UNION ALL
    SELECT l.part_id, l.part_name, list_append(w.hierarchy, l.part_id)
    FROM walk w JOIN part_links l ON l.assembly_id = w.part_id
    WHERE NOT list_contains(w.hierarchy, l.part_id)
)
SELECT array_to_string(hierarchy, '/') AS path_id, hierarchy[i + 1] AS used_in, CAST(i AS INTEGER) AS pos
FROM walk, range(0, len(hierarchy)) r(i) WHERE part_id = 'STD-0001'
