-- Employees who reach themselves through manager links.
WITH RECURSIVE e AS (SELECT DISTINCT emp_id AS c, manager_id AS p FROM employees WHERE manager_id IS NOT NULL),
up(start, cur, seen) AS (
    SELECT c, p, [c] FROM e
    UNION ALL
    SELECT u.start, e.p, list_append(u.seen, u.cur) FROM up u JOIN e ON e.c = u.cur
    WHERE u.cur <> u.start AND NOT list_contains(u.seen, u.cur)
)
SELECT l.emp_id, bool_or(coalesce(r.manager_id = r.emp_id, false)) AS self_managed
FROM (SELECT DISTINCT start AS emp_id FROM up WHERE cur = start) l JOIN employees r ON r.emp_id = l.emp_id
GROUP BY l.emp_id
