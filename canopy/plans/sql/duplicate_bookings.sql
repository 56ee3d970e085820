-- Distinct booking rows that occur at least twice.
SELECT id, date, amount, costcenterid, description, CAST(count(*) AS BIGINT) AS copies
FROM costs GROUP BY ALL HAVING count(*) >= 2
