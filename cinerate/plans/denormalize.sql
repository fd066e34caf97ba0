WITH train AS (SELECT DISTINCT * FROM ratings WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 1 AND 5), test AS (SELECT DISTINCT * FROM heldout_ratings WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 1 AND 5), um AS (SELECT user_id, avg(rating) AS m FROM train GROUP BY user_id),
dev AS (SELECT t.item_id, (t.rating - um.m) / (CASE WHEN t.rating > um.m THEN 5 - um.m WHEN t.rating < um.m THEN um.m - 1 ELSE 1 END) AS d FROM train t JOIN um USING (user_id)),
it AS (SELECT item_id, avg(d) AS d FROM dev GROUP BY item_id),
g AS (SELECT avg(rating) AS g FROM train)
SELECT user_id, item_id, rating, CASE WHEN um.m IS NULL THEN error('a test rating''s user has no training rating') ELSE um.m END AS user_mean, it.d AS item_deviation,
       g.g AS global_mean,
       CASE WHEN it.d IS NULL THEN g.g ELSE um.m + it.d * (CASE WHEN um.m + it.d > um.m THEN 5 - um.m WHEN um.m + it.d < um.m THEN um.m - 1 ELSE 1 END) END AS prediction
FROM test CROSS JOIN g LEFT JOIN um USING (user_id) LEFT JOIN it USING (item_id)
