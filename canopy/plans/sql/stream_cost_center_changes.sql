-- Paths over the cost center rows that are left after the last change to each id.
WITH RECURSIVE latest AS (
    SELECT * FROM cost_center_changes QUALIFY row_number() OVER (PARTITION BY id ORDER BY change_no DESC) = 1
),
rows_now AS (
    SELECT id, name, parentid FROM cost_centers WHERE id NOT IN (SELECT id FROM latest)
    UNION ALL
    SELECT id, name, parentid FROM latest WHERE NOT deleted
),
walk(id, name, hierarchy) AS (
    SELECT id, name, [id] FROM rows_now WHERE parentid IS NULL
    UNION ALL
    SELECT c.id, c.name, list_append(w.hierarchy, c.id)
    FROM walk w JOIN rows_now c ON c.parentid = w.id
    WHERE NOT list_contains(w.hierarchy, c.id)
)
SELECT id, name, hierarchy FROM walk
