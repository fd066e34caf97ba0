WITH train AS (SELECT DISTINCT * FROM ratings WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 1 AND 5),
g AS (SELECT avg(rating) AS g, min(rating) AS lo, max(rating) AS hi FROM train),
u AS (SELECT min(m) AS lo, max(m) AS hi FROM (SELECT avg(rating) AS m FROM train GROUP BY user_id)),
i AS (SELECT min(m) AS lo, max(m) AS hi FROM (SELECT avg(rating) AS m FROM train GROUP BY item_id))
SELECT 'ratings' AS level, abs(g.lo - g.g) < 0.5 AND abs(g.hi - g.g) < 0.5 AS users_all_close,
       abs(g.lo - g.g) < 0.5 AND abs(g.hi - g.g) < 0.5 AS items_all_close FROM g
UNION ALL
SELECT 'means', abs(u.lo - g.g) < 0.5 AND abs(u.hi - g.g) < 0.5, abs(i.lo - g.g) < 0.5 AND abs(i.hi - g.g) < 0.5
FROM g, u, i
