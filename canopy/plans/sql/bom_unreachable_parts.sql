-- Link rows that end no chain from a product.
WITH RECURSIVE walk(part_id, part_name, hierarchy) AS (
    SELECT part_id, part_name, [part_id] FROM part_links WHERE assembly_id IS NULL
    UNION ALL
    SELECT l.part_id, l.part_name, list_append(w.hierarchy, l.part_id)
    FROM walk w JOIN part_links l ON l.assembly_id = w.part_id
    WHERE NOT list_contains(w.hierarchy, l.part_id)
)
SELECT r.part_id, r.part_name, r.assembly_id FROM part_links r
WHERE r.assembly_id IS NOT NULL AND r.assembly_id NOT IN (SELECT part_id FROM walk)
