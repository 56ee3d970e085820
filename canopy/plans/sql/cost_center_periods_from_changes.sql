-- For each id the changes with a higher number than all earlier or same-day ones, each until the next takes over.
WITH days AS (SELECT *, CAST(timezone('UTC', changed_at) AS DATE) AS day FROM cost_center_changes),
governing AS (
    SELECT * FROM days d WHERE NOT EXISTS (SELECT 1 FROM days e WHERE e.id = d.id AND e.day <= d.day AND e.change_no > d.change_no)
),
periods AS (SELECT *, coalesce(CAST(lead(day) OVER (PARTITION BY id ORDER BY day) - INTERVAL 1 DAY AS DATE), DATE '9999-12-31') AS valid_to FROM governing)
SELECT c.id, c.name, c.parentid, DATE '0001-01-01' AS valid_from,
       coalesce((SELECT CAST(min(day) - INTERVAL 1 DAY AS DATE) FROM governing g WHERE g.id = c.id), DATE '9999-12-31') AS valid_to
FROM cost_centers c
UNION ALL
SELECT id, name, parentid, day, valid_to FROM periods WHERE NOT deleted
