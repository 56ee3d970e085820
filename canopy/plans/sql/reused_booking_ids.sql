-- Booking ids carrying two or more distinct rows.
SELECT id, CAST(count(DISTINCT (id, date, amount, costcenterid, description)) AS BIGINT) AS variants,
       CAST(count(*) AS BIGINT) AS rows
FROM costs GROUP BY id HAVING count(DISTINCT (id, date, amount, costcenterid, description)) >= 2
