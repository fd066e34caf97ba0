WITH rows AS (
  SELECT user_id, item_id, rating, CAST(((user_id + 2 * item_id) % 5 + 5) % 5 AS INTEGER) AS fold
  FROM (SELECT DISTINCT * FROM ratings WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 1 AND 5)),
sc AS (
SELECT 0 AS fold, x.* FROM (
  WITH tr AS (SELECT * FROM rows WHERE fold <> 0), te AS (SELECT * FROM rows WHERE fold = 0),
  g AS (SELECT avg(rating) AS g, count(DISTINCT user_id) AS u FROM tr),
  um AS (SELECT user_id, avg(rating) AS m FROM tr GROUP BY user_id),
  dev AS (SELECT t.item_id, t.rating, (t.rating - um.m) / (CASE WHEN t.rating > um.m THEN 5 - um.m WHEN t.rating < um.m THEN um.m - 1 ELSE 1 END) AS d FROM tr t JOIN um USING (user_id)),
  it AS (SELECT item_id, count(*) AS n, avg(rating) AS im, sum(d) AS s, avg(d) AS d FROM dev GROUP BY item_id)
  SELECT te.rating, g.g AS pred_global,
         CASE WHEN um.m IS NULL THEN g.g ELSE um.m END AS pred_user,
         CASE WHEN um.m IS NULL THEN g.g ELSE coalesce(it.im, g.g) END AS pred_item,
         CASE WHEN um.m IS NULL THEN g.g ELSE CASE WHEN it.d IS NULL THEN g.g ELSE um.m + it.d * (CASE WHEN um.m + it.d > um.m THEN 5 - um.m WHEN um.m + it.d < um.m THEN um.m - 1 ELSE 1 END) END END AS pred_baseline,
         CASE WHEN um.m IS NULL THEN g.g ELSE CASE WHEN (it.s + 0.0013) / (it.n + g.u * 0.0013) IS NULL THEN g.g ELSE um.m + (it.s + 0.0013) / (it.n + g.u * 0.0013) * (CASE WHEN um.m + (it.s + 0.0013) / (it.n + g.u * 0.0013) > um.m THEN 5 - um.m WHEN um.m + (it.s + 0.0013) / (it.n + g.u * 0.0013) < um.m THEN um.m - 1 ELSE 1 END) END END AS pred_smoothed
  FROM te CROSS JOIN g LEFT JOIN um USING (user_id) LEFT JOIN it USING (item_id)) x
UNION ALL SELECT 1 AS fold, x.* FROM (
  WITH tr AS (SELECT * FROM rows WHERE fold <> 1), te AS (SELECT * FROM rows WHERE fold = 1),
  g AS (SELECT avg(rating) AS g, count(DISTINCT user_id) AS u FROM tr),
  um AS (SELECT user_id, avg(rating) AS m FROM tr GROUP BY user_id),
  dev AS (SELECT t.item_id, t.rating, (t.rating - um.m) / (CASE WHEN t.rating > um.m THEN 5 - um.m WHEN t.rating < um.m THEN um.m - 1 ELSE 1 END) AS d FROM tr t JOIN um USING (user_id)),
  it AS (SELECT item_id, count(*) AS n, avg(rating) AS im, sum(d) AS s, avg(d) AS d FROM dev GROUP BY item_id)
  SELECT te.rating, g.g AS pred_global,
         CASE WHEN um.m IS NULL THEN g.g ELSE um.m END AS pred_user,
         CASE WHEN um.m IS NULL THEN g.g ELSE coalesce(it.im, g.g) END AS pred_item,
         CASE WHEN um.m IS NULL THEN g.g ELSE CASE WHEN it.d IS NULL THEN g.g ELSE um.m + it.d * (CASE WHEN um.m + it.d > um.m THEN 5 - um.m WHEN um.m + it.d < um.m THEN um.m - 1 ELSE 1 END) END END AS pred_baseline,
         CASE WHEN um.m IS NULL THEN g.g ELSE CASE WHEN (it.s + 0.0013) / (it.n + g.u * 0.0013) IS NULL THEN g.g ELSE um.m + (it.s + 0.0013) / (it.n + g.u * 0.0013) * (CASE WHEN um.m + (it.s + 0.0013) / (it.n + g.u * 0.0013) > um.m THEN 5 - um.m WHEN um.m + (it.s + 0.0013) / (it.n + g.u * 0.0013) < um.m THEN um.m - 1 ELSE 1 END) END END AS pred_smoothed
  FROM te CROSS JOIN g LEFT JOIN um USING (user_id) LEFT JOIN it USING (item_id)) x
UNION ALL SELECT 2 AS fold, x.* FROM (
  WITH tr AS (SELECT * FROM rows WHERE fold <> 2), te AS (SELECT * FROM rows WHERE fold = 2),
  g AS (SELECT avg(rating) AS g, count(DISTINCT user_id) AS u FROM tr),
  um AS (SELECT user_id, avg(rating) AS m FROM tr GROUP BY user_id),
  dev AS (SELECT t.item_id, t.rating, (t.rating - um.m) / (CASE WHEN t.rating > um.m THEN 5 - um.m WHEN t.rating < um.m THEN um.m - 1 ELSE 1 END) AS d FROM tr t JOIN um USING (user_id)),
  it AS (SELECT item_id, count(*) AS n, avg(rating) AS im, sum(d) AS s, avg(d) AS d FROM dev GROUP BY item_id)
  SELECT te.rating, g.g AS pred_global,
         CASE WHEN um.m IS NULL THEN g.g ELSE um.m END AS pred_user,
         CASE WHEN um.m IS NULL THEN g.g ELSE coalesce(it.im, g.g) END AS pred_item,
         CASE WHEN um.m IS NULL THEN g.g ELSE CASE WHEN it.d IS NULL THEN g.g ELSE um.m + it.d * (CASE WHEN um.m + it.d > um.m THEN 5 - um.m WHEN um.m + it.d < um.m THEN um.m - 1 ELSE 1 END) END END AS pred_baseline,
         CASE WHEN um.m IS NULL THEN g.g ELSE CASE WHEN (it.s + 0.0013) / (it.n + g.u * 0.0013) IS NULL THEN g.g ELSE um.m + (it.s + 0.0013) / (it.n + g.u * 0.0013) * (CASE WHEN um.m + (it.s + 0.0013) / (it.n + g.u * 0.0013) > um.m THEN 5 - um.m WHEN um.m + (it.s + 0.0013) / (it.n + g.u * 0.0013) < um.m THEN um.m - 1 ELSE 1 END) END END AS pred_smoothed
  FROM te CROSS JOIN g LEFT JOIN um USING (user_id) LEFT JOIN it USING (item_id)) x
UNION ALL SELECT 3 AS fold, x.* FROM (
  WITH tr AS (SELECT * FROM rows WHERE fold <> 3), te AS (SELECT * FROM rows WHERE fold = 3),
  g AS (SELECT avg(rating) AS g, count(DISTINCT user_id) AS u FROM tr),
  um AS (SELECT user_id, avg(rating) AS m FROM tr GROUP BY user_id),
  dev AS (SELECT t.item_id, t.rating, (t.rating - um.m) / (CASE WHEN t.rating > um.m THEN 5 - um.m WHEN t.rating < um.m THEN um.m - 1 ELSE 1 END) AS d FROM tr t JOIN um USING (user_id)),
  it AS (SELECT item_id, count(*) AS n, avg(rating) AS im, sum(d) AS s, avg(d) AS d FROM dev GROUP BY item_id)
  SELECT te.rating, g.g AS pred_global,
         CASE WHEN um.m IS NULL THEN g.g ELSE um.m END AS pred_user,
         CASE WHEN um.m IS NULL THEN g.g ELSE coalesce(it.im, g.g) END AS pred_item,
         CASE WHEN um.m IS NULL THEN g.g ELSE CASE WHEN it.d IS NULL THEN g.g ELSE um.m + it.d * (CASE WHEN um.m + it.d > um.m THEN 5 - um.m WHEN um.m + it.d < um.m THEN um.m - 1 ELSE 1 END) END END AS pred_baseline,
         CASE WHEN um.m IS NULL THEN g.g ELSE CASE WHEN (it.s + 0.0013) / (it.n + g.u * 0.0013) IS NULL THEN g.g ELSE um.m + (it.s + 0.0013) / (it.n + g.u * 0.0013) * (CASE WHEN um.m + (it.s + 0.0013) / (it.n + g.u * 0.0013) > um.m THEN 5 - um.m WHEN um.m + (it.s + 0.0013) / (it.n + g.u * 0.0013) < um.m THEN um.m - 1 ELSE 1 END) END END AS pred_smoothed
  FROM te CROSS JOIN g LEFT JOIN um USING (user_id) LEFT JOIN it USING (item_id)) x
UNION ALL SELECT 4 AS fold, x.* FROM (
  WITH tr AS (SELECT * FROM rows WHERE fold <> 4), te AS (SELECT * FROM rows WHERE fold = 4),
  g AS (SELECT avg(rating) AS g, count(DISTINCT user_id) AS u FROM tr),
  um AS (SELECT user_id, avg(rating) AS m FROM tr GROUP BY user_id),
  dev AS (SELECT t.item_id, t.rating, (t.rating - um.m) / (CASE WHEN t.rating > um.m THEN 5 - um.m WHEN t.rating < um.m THEN um.m - 1 ELSE 1 END) AS d FROM tr t JOIN um USING (user_id)),
  it AS (SELECT item_id, count(*) AS n, avg(rating) AS im, sum(d) AS s, avg(d) AS d FROM dev GROUP BY item_id)
  SELECT te.rating, g.g AS pred_global,
         CASE WHEN um.m IS NULL THEN g.g ELSE um.m END AS pred_user,
         CASE WHEN um.m IS NULL THEN g.g ELSE coalesce(it.im, g.g) END AS pred_item,
         CASE WHEN um.m IS NULL THEN g.g ELSE CASE WHEN it.d IS NULL THEN g.g ELSE um.m + it.d * (CASE WHEN um.m + it.d > um.m THEN 5 - um.m WHEN um.m + it.d < um.m THEN um.m - 1 ELSE 1 END) END END AS pred_baseline,
         CASE WHEN um.m IS NULL THEN g.g ELSE CASE WHEN (it.s + 0.0013) / (it.n + g.u * 0.0013) IS NULL THEN g.g ELSE um.m + (it.s + 0.0013) / (it.n + g.u * 0.0013) * (CASE WHEN um.m + (it.s + 0.0013) / (it.n + g.u * 0.0013) > um.m THEN 5 - um.m WHEN um.m + (it.s + 0.0013) / (it.n + g.u * 0.0013) < um.m THEN um.m - 1 ELSE 1 END) END END AS pred_smoothed
  FROM te CROSS JOIN g LEFT JOIN um USING (user_id) LEFT JOIN it USING (item_id)) x),
long AS (SELECT 'global' AS method, pred_global AS prediction, rating, fold FROM sc
  UNION ALL SELECT 'per_user' AS method, pred_user AS prediction, rating, fold FROM sc
  UNION ALL SELECT 'per_item' AS method, pred_item AS prediction, rating, fold FROM sc
  UNION ALL SELECT 'baseline' AS method, pred_baseline AS prediction, rating, fold FROM sc
  UNION ALL SELECT 'baseline_smoothed' AS method, pred_smoothed AS prediction, rating, fold FROM sc)
SELECT CAST(fold AS INTEGER) AS fold, method, count(*) AS test_rows, avg(abs(prediction - rating)) AS mae
FROM long GROUP BY fold, method
