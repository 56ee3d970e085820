-- Per booking id, what each load credits to cost center D500, where the two differ.
WITH RECURSIVE walk(id, name, hierarchy) AS (
    SELECT id, name, [id] FROM cost_centers WHERE parentid IS NULL
    UNION ALL
    SELECT c.id, c.name, list_append(w.hierarchy, c.id)
    FROM walk w JOIN cost_centers c ON c.parentid = w.id
    WHERE NOT list_contains(w.hierarchy, c.id)
),
inside AS (SELECT id FROM walk WHERE list_contains(hierarchy, 'D500')),
credited AS (
    SELECT c.id, c.amount AS before, CAST(NULL AS DECIMAL(18,2)) AS after FROM costs_earlier c JOIN inside i ON c.costcenterid = i.id
    UNION ALL
    SELECT c.id, CAST(NULL AS DECIMAL(18,2)), c.amount FROM costs c JOIN inside i ON c.costcenterid = i.id
),
sums AS (SELECT id, coalesce(sum(before), 0) AS b, coalesce(sum(after), 0) AS a FROM credited GROUP BY id)
SELECT id,
       CASE WHEN id NOT IN (SELECT id FROM costs_earlier) THEN 'added' WHEN id NOT IN (SELECT id FROM costs) THEN 'removed' ELSE 'changed' END AS reason,
       CAST(b AS DECIMAL(28,2)) AS amount_before, CAST(a AS DECIMAL(28,2)) AS amount_after, CAST(a - b AS DECIMAL(28,2)) AS change
FROM sums WHERE a <> b
