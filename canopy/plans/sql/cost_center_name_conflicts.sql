-- Ids whose rows carry different names, NULL counting as a name.
SELECT id, list_sort(list_distinct(list(name))) AS names, bool_or(name IS NULL) AS has_null
FROM cost_centers GROUP BY id HAVING count(DISTINCT name) + max(CASE WHEN name IS NULL THEN 1 ELSE 0 END) >= 2
