-- Per id: repeated rows, parent count, self parent, dangling parent and loop membership.
WITH RECURSIVE e AS (SELECT DISTINCT id AS c, parentid AS p FROM cost_centers WHERE parentid IS NOT NULL),
up(start, cur, seen) AS (
    SELECT c, p, [c] FROM e
    UNION ALL
    SELECT u.start, e.p, list_append(u.seen, u.cur) FROM up u JOIN e ON e.c = u.cur
    WHERE u.cur <> u.start AND NOT list_contains(u.seen, u.cur)
),
loops AS (SELECT DISTINCT start AS id FROM up WHERE cur = start),
copies AS (SELECT id, name, parentid, count(*) AS n FROM cost_centers GROUP BY ALL),
per_id AS (
    SELECT id,
           bool_or(n > 1) AS repeated,
           CAST(count(DISTINCT parentid) AS BIGINT) AS parent_count,
           coalesce(bool_or(parentid = id), false) AS self_parent,
           bool_or(parentid IS NOT NULL AND parentid NOT IN (SELECT id FROM cost_centers)) AS dangling_parent
    FROM copies GROUP BY id
)
SELECT p.id, p.repeated, p.parent_count, p.self_parent, p.dangling_parent, l.id IS NOT NULL AS in_loop
FROM per_id p LEFT JOIN loops l ON l.id = p.id
WHERE p.repeated OR p.parent_count > 1 OR p.self_parent OR p.dangling_parent OR l.id IS NOT NULL
