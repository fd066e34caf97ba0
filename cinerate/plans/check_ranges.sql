WITH train AS (SELECT DISTINCT * FROM ratings WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 1 AND 5),
test AS (SELECT DISTINCT * FROM heldout_ratings WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 1 AND 5),
g AS (SELECT avg(rating) AS g, count(DISTINCT user_id) AS u FROM train),
um AS (SELECT user_id, avg(rating) AS m FROM train GROUP BY user_id),
dev AS (SELECT t.item_id, t.rating, (t.rating - um.m) / (CASE WHEN t.rating > um.m THEN 5 - um.m WHEN t.rating < um.m THEN um.m - 1 ELSE 1 END) AS d
        FROM train t JOIN um USING (user_id)),
it AS (SELECT item_id, count(*) AS n, avg(rating) AS im, sum(d) AS s, avg(d) AS d FROM dev GROUP BY item_id),
devs AS (SELECT count(*) AS deviations, count(*) FILTER (WHERE d < -1 - 1e-9 OR d > 1 + 1e-9) AS deviations_out FROM dev),
preds AS (SELECT CASE WHEN it.d IS NULL THEN g.g ELSE um.m + it.d * (CASE WHEN um.m + it.d > um.m THEN 5 - um.m WHEN um.m + it.d < um.m THEN um.m - 1 ELSE 1 END) END AS p FROM test CROSS JOIN g JOIN um USING (user_id) LEFT JOIN it USING (item_id)),
p AS (SELECT count(*) AS predictions, count(*) FILTER (WHERE p < 1 - 1e-9 OR p > 5 + 1e-9) AS predictions_out FROM preds)
SELECT deviations, deviations_out, predictions, predictions_out, deviations_out = 0 AND predictions_out = 0 AS passed
FROM devs, p
