WITH train AS (SELECT DISTINCT * FROM ratings WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 1 AND 5),
test AS (SELECT DISTINCT * FROM heldout_ratings WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 1 AND 5),
g AS (SELECT avg(rating) AS g, count(DISTINCT user_id) AS u FROM train),
um AS (SELECT user_id, avg(rating) AS m FROM train GROUP BY user_id),
dev AS (SELECT t.item_id, t.rating, (t.rating - um.m) / (CASE WHEN t.rating > um.m THEN 5 - um.m WHEN t.rating < um.m THEN um.m - 1 ELSE 1 END) AS d
        FROM train t JOIN um USING (user_id)),
it AS (SELECT item_id, count(*) AS n, avg(rating) AS im, sum(d) AS s, avg(d) AS d FROM dev GROUP BY item_id),
alphas AS (SELECT 0::DOUBLE AS a UNION ALL SELECT 0.0005::DOUBLE AS a UNION ALL SELECT 0.0013::DOUBLE AS a UNION ALL SELECT 0.005::DOUBLE AS a UNION ALL SELECT 0.02::DOUBLE AS a UNION ALL SELECT 0.1::DOUBLE AS a UNION ALL SELECT 0.5::DOUBLE AS a),
maes AS (
  SELECT alphas.a AS alpha,
         avg(abs(CASE WHEN um.m IS NULL THEN error('a test rating''s user has no training rating')
                      ELSE CASE WHEN (it.s + alphas.a) / (it.n + g.u * alphas.a) IS NULL THEN g.g ELSE um.m + (it.s + alphas.a) / (it.n + g.u * alphas.a) * (CASE WHEN um.m + (it.s + alphas.a) / (it.n + g.u * alphas.a) > um.m THEN 5 - um.m WHEN um.m + (it.s + alphas.a) / (it.n + g.u * alphas.a) < um.m THEN um.m - 1 ELSE 1 END) END END - test.rating)) AS mae
  FROM test CROSS JOIN g CROSS JOIN alphas LEFT JOIN um USING (user_id) LEFT JOIN it USING (item_id)
  GROUP BY alphas.a)
SELECT alpha, mae, alpha = (SELECT alpha FROM maes ORDER BY mae, alpha LIMIT 1) AS best FROM maes
