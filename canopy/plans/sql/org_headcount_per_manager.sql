-- Chains below and direct reports per manager.
WITH RECURSIVE walk(emp_id, name, chain) AS (
    SELECT emp_id, name, [emp_id] FROM employees WHERE manager_id IS NULL
    UNION ALL
    SELECT e.emp_id, e.name, list_append(w.chain, e.emp_id)
    FROM walk w JOIN employees e ON e.manager_id = w.emp_id
    WHERE NOT list_contains(w.chain, e.emp_id)
),
above AS (SELECT chain[i] AS emp_id, i = len(chain) - 1 AS direct FROM walk, range(1, len(chain)) r(i))
SELECT emp_id, CAST(count(*) AS BIGINT) AS headcount, CAST(count(*) FILTER (WHERE direct) AS BIGINT) AS direct_reports
FROM above GROUP BY emp_id
