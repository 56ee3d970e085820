-- Closure table of the reporting chains.
WITH RECURSIVE walk(emp_id, name, chain) AS (
    SELECT emp_id, name, [emp_id] FROM employees WHERE manager_id IS NULL
    UNION ALL
    SELECT e.emp_id, e.name, list_append(w.chain, e.emp_id)
    FROM walk w JOIN employees e ON e.manager_id = w.emp_id
    WHERE NOT list_contains(w.chain, e.emp_id)
)
SELECT emp_id, chain[i] AS manager, CAST(i AS INTEGER) AS manager_depth, CAST(len(chain) AS INTEGER) AS depth
FROM walk, range(1, len(chain) + 1) r(i)
