-- Employee 5 and every report reached below, once per chain.
WITH RECURSIVE walk(emp_id, name, chain) AS (
    SELECT emp_id, name, [emp_id] FROM employees WHERE emp_id = 5
    UNION ALL
    SELECT e.emp_id, e.name, list_append(w.chain, e.emp_id)
    FROM walk w JOIN employees e ON e.manager_id = w.emp_id
    WHERE NOT list_contains(w.chain, e.emp_id)
)
SELECT emp_id, name FROM walk
