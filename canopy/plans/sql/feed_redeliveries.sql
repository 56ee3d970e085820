-- File names delivered more than once and whether all copies agree.
WITH d AS (
    SELECT file_name, count(DISTINCT loaded_at) AS deliveries, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
    FROM cost_feed GROUP BY file_name HAVING count(DISTINCT loaded_at) >= 2
),
pairs AS (SELECT file_name, line_no, line, count(DISTINCT loaded_at) AS holders FROM cost_feed GROUP BY ALL)
SELECT d.file_name, CAST(d.deliveries AS BIGINT) AS deliveries, d.first_loaded_at, d.last_loaded_at,
       bool_and(p.holders = d.deliveries) AS identical
FROM d JOIN pairs p ON p.file_name = d.file_name
GROUP BY d.file_name, d.deliveries, d.first_loaded_at, d.last_loaded_at
