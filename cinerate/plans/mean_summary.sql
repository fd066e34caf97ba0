WITH train AS (SELECT DISTINCT * FROM ratings WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 1 AND 5),
u AS (SELECT avg(rating) AS m FROM train GROUP BY user_id),
i AS (SELECT avg(rating) AS m FROM train GROUP BY item_id)
SELECT 'users' AS level, min(m) AS min_mean, max(m) AS max_mean, avg(m) AS avg_mean, count(*) AS keys FROM u
UNION ALL
SELECT 'items', min(m), max(m), avg(m), count(*) FROM i
