-- Level table with 24 level columns: the path's i-th id in level i, NULL past its end.
WITH RECURSIVE walk(id, name, hierarchy) AS (
    SELECT id, name, [id] FROM cost_centers WHERE parentid IS NULL
    UNION ALL
    SELECT c.id, c.name, list_append(w.hierarchy, c.id)
    FROM walk w JOIN cost_centers c ON c.parentid = w.id
    WHERE NOT list_contains(w.hierarchy, c.id)
)
SELECT id,
       hierarchy[1] AS level1,
       hierarchy[2] AS level2,
       hierarchy[3] AS level3,
       hierarchy[4] AS level4,
       hierarchy[5] AS level5,
       hierarchy[6] AS level6,
       hierarchy[7] AS level7,
       hierarchy[8] AS level8,
       hierarchy[9] AS level9,
       hierarchy[10] AS level10,
       hierarchy[11] AS level11,
       hierarchy[12] AS level12,
       hierarchy[13] AS level13,
       hierarchy[14] AS level14,
       hierarchy[15] AS level15,
       hierarchy[16] AS level16,
       hierarchy[17] AS level17,
       hierarchy[18] AS level18,
       hierarchy[19] AS level19,
       hierarchy[20] AS level20,
       hierarchy[21] AS level21,
       hierarchy[22] AS level22,
       hierarchy[23] AS level23,
       hierarchy[24] AS level24
FROM walk
