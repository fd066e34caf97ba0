WITH train AS (SELECT DISTINCT * FROM ratings WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 1 AND 5),
test AS (SELECT DISTINCT * FROM heldout_ratings WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 1 AND 5),
g AS (SELECT avg(rating) AS g, count(DISTINCT user_id) AS u FROM train),
um AS (SELECT user_id, avg(rating) AS m FROM train GROUP BY user_id),
dev AS (SELECT t.item_id, t.rating, (t.rating - um.m) / (CASE WHEN t.rating > um.m THEN 5 - um.m WHEN t.rating < um.m THEN um.m - 1 ELSE 1 END) AS d
        FROM train t JOIN um USING (user_id)),
it AS (SELECT item_id, count(*) AS n, avg(rating) AS im, sum(d) AS s, avg(d) AS d FROM dev GROUP BY item_id)
SELECT item_id, n AS ratings, s AS deviation_sum, d AS item_deviation FROM it
