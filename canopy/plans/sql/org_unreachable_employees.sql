-- Employee rows that end no chain from the top.
WITH RECURSIVE walk(emp_id, name, chain) AS (
    SELECT emp_id, name, [emp_id] FROM employees WHERE manager_id IS NULL
    UNION ALL
    SELECT e.emp_id, e.name, list_append(w.chain, e.emp_id)
    FROM walk w JOIN employees e ON e.manager_id = w.emp_id
    WHERE NOT list_contains(w.chain, e.emp_id)
)
SELECT r.emp_id, r.name, r.manager_id, r.title FROM employees r
WHERE r.manager_id IS NOT NULL AND r.manager_id NOT IN (SELECT emp_id FROM walk)
