WITH train AS (SELECT DISTINCT * FROM ratings WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 1 AND 5),
test AS (SELECT DISTINCT * FROM heldout_ratings WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 1 AND 5),
g AS (SELECT avg(rating) AS g, count(DISTINCT user_id) AS u FROM train),
um AS (SELECT user_id, avg(rating) AS m FROM train GROUP BY user_id),
dev AS (SELECT t.item_id, t.rating, (t.rating - um.m) / (CASE WHEN t.rating > um.m THEN 5 - um.m WHEN t.rating < um.m THEN um.m - 1 ELSE 1 END) AS d
        FROM train t JOIN um USING (user_id)),
it AS (SELECT item_id, count(*) AS n, avg(rating) AS im, sum(d) AS s, avg(d) AS d FROM dev GROUP BY item_id),
scored AS (
  SELECT test.*, g.g AS pred_global,
         CASE WHEN um.m IS NULL THEN error('a test rating''s user has no training rating') ELSE um.m END AS pred_user,
         coalesce(it.im, g.g) AS pred_item,
         CASE WHEN it.d IS NULL THEN g.g ELSE um.m + it.d * (CASE WHEN um.m + it.d > um.m THEN 5 - um.m WHEN um.m + it.d < um.m THEN um.m - 1 ELSE 1 END) END AS pred_baseline,
         CASE WHEN (it.s + 0.0013) / (it.n + g.u * 0.0013) IS NULL THEN g.g ELSE um.m + (it.s + 0.0013) / (it.n + g.u * 0.0013) * (CASE WHEN um.m + (it.s + 0.0013) / (it.n + g.u * 0.0013) > um.m THEN 5 - um.m WHEN um.m + (it.s + 0.0013) / (it.n + g.u * 0.0013) < um.m THEN um.m - 1 ELSE 1 END) END AS pred_smoothed
  FROM test CROSS JOIN g LEFT JOIN um USING (user_id) LEFT JOIN it USING (item_id)),
long AS (SELECT 'global' AS method, pred_global AS prediction, rating FROM scored
  UNION ALL SELECT 'per_user' AS method, pred_user AS prediction, rating FROM scored
  UNION ALL SELECT 'per_item' AS method, pred_item AS prediction, rating FROM scored
  UNION ALL SELECT 'baseline' AS method, pred_baseline AS prediction, rating FROM scored
  UNION ALL SELECT 'baseline_smoothed' AS method, pred_smoothed AS prediction, rating FROM scored)
SELECT method, avg(abs(prediction - rating)) AS mae FROM long GROUP BY method
