-- References that name no cost center and match none or several loosely, with all ids at most one typing error away.
WITH ids AS (SELECT DISTINCT id, translate(trim(id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS loose FROM cost_centers),
used AS (
    SELECT 'cost_centers' AS source, parentid AS reference, count(*) AS n FROM cost_centers GROUP BY parentid
    UNION ALL SELECT 'costs', costcenterid, count(*) FROM costs GROUP BY costcenterid
),
broken AS (
    SELECT *, translate(trim(reference, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS loose
    FROM used WHERE reference IS NOT NULL AND reference NOT IN (SELECT id FROM ids)
)
SELECT b.source, b.reference, list_sort(list(i.id)) AS candidates, b.n AS rows
FROM broken b JOIN ids i ON abs(length(b.loose) - length(i.loose)) <= 1 AND (b.loose = i.loose OR levenshtein(b.loose, i.loose) = 1)
WHERE (SELECT count(*) FROM ids j WHERE j.loose = b.loose) <> 1
GROUP BY b.source, b.reference, b.n
