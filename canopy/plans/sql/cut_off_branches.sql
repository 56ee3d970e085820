-- Missing parents and loops, with the ids that lead to them but to no root.
WITH RECURSIVE e AS (SELECT DISTINCT id AS c, parentid AS p FROM cost_centers WHERE parentid IS NOT NULL),
up(start, cur) AS (SELECT c, p FROM e UNION SELECT u.start, e.p FROM up u JOIN e ON e.c = u.cur),
roots AS (SELECT DISTINCT id FROM cost_centers WHERE parentid IS NULL),
cut AS (SELECT DISTINCT id FROM cost_centers WHERE id NOT IN (SELECT id FROM roots)
        AND id NOT IN (SELECT start FROM up WHERE cur IN (SELECT id FROM roots))),
loops AS (SELECT a.start AS id, min(a.cur) AS cause FROM up a JOIN up b ON b.start = a.cur AND b.cur = a.start GROUP BY a.start),
causes AS (
    SELECT 'missing' AS kind, p AS cause, c AS id FROM e WHERE p NOT IN (SELECT id FROM cost_centers)
    UNION ALL SELECT 'loop', cause, id FROM loops
),
hidden AS (
    SELECT DISTINCT k.kind, k.cause, c.id FROM causes k JOIN cut c
    ON c.id = k.id OR EXISTS (SELECT 1 FROM up u WHERE u.start = c.id AND u.cur = k.id)
),
own AS (SELECT costcenterid AS id, sum(amount) AS own FROM costs GROUP BY costcenterid),
sums AS (SELECT h.kind, h.cause, count(*) AS cut_off, sum(o.own) AS amount FROM hidden h LEFT JOIN own o ON o.id = h.id GROUP BY h.kind, h.cause)
SELECT k.kind, k.cause, list_sort(list(DISTINCT k.id)) AS ids, coalesce(any_value(s.cut_off), 0) AS cut_off, CAST(any_value(s.amount) AS DECIMAL(28,2)) AS amount
FROM causes k LEFT JOIN sums s ON s.kind = k.kind AND s.cause = k.cause GROUP BY k.kind, k.cause
