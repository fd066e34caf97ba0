WITH train AS (SELECT DISTINCT * FROM ratings WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 1 AND 5),
um AS (SELECT user_id, avg(rating) AS m FROM train GROUP BY user_id)
SELECT t.user_id, t.item_id, t.rating, t.rated_at, um.m AS user_mean,
       (t.rating - um.m) / (CASE WHEN t.rating > um.m THEN 5 - um.m WHEN t.rating < um.m THEN um.m - 1 ELSE 1 END) AS deviation
FROM train t JOIN um USING (user_id)
